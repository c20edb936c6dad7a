"""Text corpus tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from scenevault.llm.runtime import configure_session
from scenevault.sources import storage


class Corpus:
    """Lazy scans of the tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = str(folder)

    @property
    def documents(self) -> DataFrame:
        """Text documents: `doc_id, text, lang, source, n_chars`."""
        return self._scan("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: `doc_id, quality, toxic`."""
        return self._scan("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Test items that must not appear in training data: `item_id, text`."""
        return self._scan("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: `vec_id, embedding, label`."""
        return self._scan("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: `page_id, url, html`."""
        return self._scan("pages")

    @property
    def conversations(self) -> DataFrame:
        """Conversation turns: `conv_id, turn, role, text`."""
        return self._scan("conversations")

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.parquet(storage.join(self.folder, f"{name}.parquet"))
