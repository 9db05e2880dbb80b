"""Digests of token ids and of the texts they decode to.

They have a module of their own because every Python worker imports the whole
module that a function comes from, and keeps it in memory.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc


def only_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Number of tokens, and digests of the ids and of the bytes they decode to."""
    listed = [",".join(map(str, tokens.values.to_numpy().tolist())).encode() for tokens in batch.column("tokens")]
    decoded = (text.as_buffer() for text in batch.column("decoded"))
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id"), pc.list_value_length(batch.column("tokens")).cast(pa.int64()),
        pa.array([hashlib.sha256(ids).hexdigest() for ids in listed], pa.string()),
        pa.array([hashlib.sha256(text).hexdigest() for text in decoded], pa.string()),
    ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def tokens_with_digest(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The token ids, their number, and a digest of the bytes they decode to."""
    digests = [hashlib.sha256(text.as_buffer()).hexdigest() for text in batch.column("decoded")]
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id"), pc.list_value_length(batch.column("tokens")), batch.column("tokens"), pa.array(digests, pa.string())],
        names=["doc_id", "n_tokens", "tokens", "decoded_sha256"])
