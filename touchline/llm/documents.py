"""Keys for identifying documents in a corpus."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a composite key struct of ``doc_id`` and ``version``, a hash of the text.

    Use it to join results back to their source text, even when ids are null or several texts
    share an id.
    """
    # Match the key's type when read back from storage, or the implicit cast in a join would shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, version: bigint>"
    )
