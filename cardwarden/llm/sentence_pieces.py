"""SentencePiece encoding and decoding of a corpus using the ``tokenizers`` library.

Each task encodes its batches on ``spark.task.cpus`` threads (minimum two). No shuffle is required.
If ``model_path`` is omitted, the model defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwarden.llm.arrays import lengths_to_offsets
from cardwarden.llm.corpus import document_id, read_table, valid_text
from cardwarden.llm.encoding import Tokens, read_tokenizer
from cardwarden.llm.piece_model import piece_model
from cardwarden.llm.tasks import Columns, map_batches, map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    docs_df: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id`` and token ``ids`` without BOS or EOS.

    With ``verify``, two extra columns report whether the ``sentencepiece`` library produces the
    same ids (``parity``) and whether they decode to the input (``round_trip``). Text that is
    changed by normalisation or contains the space marker U+2581 does not round-trip.

    Null and empty texts produce no tokens. Null document ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    model_file = read_tokenizer(model_path, DEFAULT_MODEL)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        model = piece_model(model_file)
        texts = batch["text"]
        tokens = model.encode(texts)
        yield batch["doc_id"]
        yield pa.LargeListArray.from_arrays(tokens.bounds, tokens.ids)
        if verify:
            yield [
                tokens.ids[start:end].tolist() == model.original.encode(text)
                for text, (start, end) in zip(
                    texts.to_pylist(), pairwise(tokens.bounds)
                )
            ]
            yield pc.equal(model.decode(tokens), texts)

    schema = (
        "doc_id long, ids array<int>" + ", parity boolean, round_trip boolean" * verify
    )
    return map_texts(docs_df.select(document_id(), valid_text()), encode_batch, schema)


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null arrays, empty arrays and control pieces decode to an empty string. Null or
    out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    model_file = read_tokenizer(model_path, DEFAULT_MODEL)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["ids"].flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        return batch["doc_id"], piece_model(model_file).decode(Tokens(ids, offsets))

    ids_df = encoded_df.select(document_id(), col("ids").cast("array<long>"))
    return map_batches(
        ids_df, lambda batches: map(decode_batch, batches), "doc_id long, text string"
    )


def verified_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, checking the round trip and parity with ``sentencepiece``."""
    encoded_df = encode_pieces(read_table(spark, data_dir), verify=True)
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "parity", "round_trip"
    )
