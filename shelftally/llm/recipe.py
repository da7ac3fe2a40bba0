"""Default data mixture and sequence format for a training corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from shelftally.llm.mixing import TemperedTarget
from shelftally.llm.packing import pack_documents
from shelftally.llm.tokens import resolve_tokenizer_path

MIXTURE_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.5),
}
KEEP_SHARE = 0.6

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences that each match the input's source distribution, and return the pieces."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that a data loader can verify each piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )
