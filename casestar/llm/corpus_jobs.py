"""The corpus operators applied to the stored tables, one job each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.embedding_links import linked_vectors
from casestar.llm.languages import identify_languages, learn_languages
from casestar.llm.line_quality import judge_documents
from casestar.llm.line_runs import drop_common_lines
from casestar.llm.mixing import mix_sources
from casestar.llm.near_duplicates import near_duplicate_groups
from casestar.llm.packing import pack_sequences, token_pieces
from casestar.llm.personal_data import KINDS, email_spans, find_personal_data
from casestar.llm.quality_model import learn_quality, score_quality
from casestar.llm.ranked_search import ranked_documents
from casestar.llm.token_counts import count_trees, edit_trees, tree_text
from casestar.llm.tokens import tokenizer_file
from casestar.llm.vector_codes import compress_vectors
from casestar.llm.web_archives import read_archives, write_archives
from casestar.session import ensure_checkpoint_dir, new_run_folder
from casestar.sources.tables import read_table


def held_out() -> Column:
    """Whether a document is in the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents and mark one of each group as kept."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return pack_sequences(token_pieces(read_table(spark, folder, "documents"), tokenizer_file(), 4096), 4096)


def redacted_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after its e-mail addresses are
    replaced by a placeholder.

    The documents' count trees are kept as a table. The redaction starts from
    there and encodes only what it touches.
    """
    kept = f"{new_run_folder(spark, 'token_counts')}/trees"
    count_trees(read_table(spark, folder, "documents"), tokenizer_file()).write.option("compression", "zstd").parquet(kept)
    trees = spark.read.parquet(kept)
    found = F.transform(email_spans(tree_text(F.col("parts"))),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("[email]").alias("new")))
    return edit_trees(trees.withColumn("edits", found), tokenizer_file()).drop("parts", "sums")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it is worth keeping."""
    return judge_documents(read_table(spark, folder, "documents"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that many documents share and give a digest of what is left."""
    kept = drop_common_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the personal data of every document.

    The counts and ``base_sha256`` cover the fixed forms; ``spans`` also has
    what was found by its context.
    """
    found = find_personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[of_kind(k).alias(f"n_{k}") for k in KINDS], F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.sort_array(F.array_union("base", "found"))).alias("spans"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix of the sources by weight."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Count each vector's near duplicates and mark one of each group as kept."""
    found = linked_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as WARC records and report what the archives give back."""
    archives = new_run_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    page = lambda record: F.nullif(F.split(record, ":")[2], F.lit("")).cast("long")
    ensure_checkpoint_dir(spark)
    records = read_archives(spark, archives).select(
        "record_id", "type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")).checkpoint()
    stored = records.where("type = 'response'")
    source = stored.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("type = 'revisit'").select("record_id", "type", "refers_to").join(source, "refers_to", "left")
    return stored.unionByName(revisits).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page(F.col("refers_to")).alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter is never learned from."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every vector to 16 codebook numbers and report what that loses.

    ``label_error`` sums the errors of all vectors with the same label.
    """
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"))
    coded = coded.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books and books.digest()).cast("string").alias("codebooks_sha256"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document; a quarter is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def ranked_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
