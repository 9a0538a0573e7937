"""Planning ahead of execution: table lists, upcoming loads, read splits and compaction."""
