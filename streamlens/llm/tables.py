"""Names and schemas of the corpus tables in a data directory."""

from streamlens.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality bigint")
