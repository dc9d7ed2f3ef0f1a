"""The text operators as jobs over a folder of tables: ``documents``, ``pages``, ``embeddings`` and
``labels``, each a Parquet table. Every job takes (spark, folder) and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.llm import alignment, bpe, html_text, language, licenses, packing, phrases, pii, quality, simhash, vectors, warc
from eventide.llm.common import prepare, read_table, stored


def tokenizer(name: str, folder: str | None = None) -> bpe.Tokenizer:
    """A public tokenizer file, from ``folder`` or else the one that TOKENIZER_DIR names."""
    return bpe.Tokenizer.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def fold(key: str, folds: int) -> F.Column:
    """The row's fold, 0 to folds - 1, by the CRC-32 of its key's decimal digits."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint (3-word shingles) and the smallest doc_id of its group of near
    duplicates (at most 3 differing bits from link to link)."""
    prepare(spark)
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. Fold 1 of 3 is held out: its labels are not learned from."""
    prepare(spark)
    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.fit_language_model(documents.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_language(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document. Fold 0 of 5 is held out: its labels are not learned from."""
    prepare(spark)
    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality_model(documents, read_table(spark, folder, "labels").where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return quality.score_quality(rows, model).select("doc_id", "held_out", "score", "predicted")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the lower-case word tokenizer and decoded again: the number of ids, and
    digests of the ids and of the decoded text, by which two runs or two encoders can be compared."""
    prepare(spark)
    words = tokenizer("word_bpe_49k.json")
    encoded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), words)
    decoded = bpe.decode_ids(encoded.select("doc_id", "ids"), words)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def archived_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and list the records read back."""
    prepare(spark)
    path = session.new_work_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.archived_pages(warc.read_archives(spark, path)).select(
        F.col("id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind the fixed rules find, a digest of those
    spans, and all spans, with those that the random field adds, as kind:start:end."""
    prepare(spark)
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda column: F.array_join(
        F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    number = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(joined("pattern_spans").cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    prepare(spark)
    found = html_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def pack_documents(documents: DataFrame, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document goes among training sequences of ``capacity`` tokens, with a
    checksum of the piece's ids (byte-level tokenizer; id 2 ends every document)."""
    pieces = packing.token_pieces(documents.select("doc_id", "text"), tokenizer("byte_bpe_50k.json"), 2, capacity)
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(stored(pieces, "pieces"), ["doc_id", "piece"], capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    prepare(spark)
    return pack_documents(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    prepare(spark)
    return vectors.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products with other vectors of every vector whose id is divisible by 50."""
    prepare(spark)
    return vectors.exact_top_k(read_table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5)


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under two tokenizers, grouped where both end: how many tokens, groups and
    links, a digest of the groups, and how common the links are in the whole corpus."""
    prepare(spark)
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    pair = alignment.TokenizerPair.read(*(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in names))
    aligned = alignment.align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    weighed = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document. ``labels`` are those of both; ``score`` is the largest
    share of a phrase or notice that was found, 0 without any."""
    prepare(spark)
    found = licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    at = F.col("places.word")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    prepare(spark)
    return phrases.mine_phrases(read_table(spark, folder, "documents"), top=2000)
