"""Split batches of texts into words and encode the words as integer ids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeferry.llm.arrays import to_list_array, sizes_to_offsets


class TokenizedTexts(NamedTuple):
    """The flattened words of all texts, with ``offsets`` marking where each text starts."""

    spellings: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace (space, tab, LF, VT, FF and CR). The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        return cls(
            tokens.flatten(), sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
        ).where(is_word)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        return (
            self
            if mask.all()
            else TokenizedTexts(
                self.spellings.filter(mask), sizes_to_offsets(mask)[self.offsets]
            )
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's id and the dictionary of distinct words."""
        encoded = self.spellings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.spellings, self.offsets),
            pa.scalar(" ", self.spellings.type),
        )


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text as a UTF-8 ``bytes`` object, for hashing."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
