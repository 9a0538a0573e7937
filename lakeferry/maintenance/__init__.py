"""Post-load lake maintenance: retention, erasure, reruns and rollbacks."""
