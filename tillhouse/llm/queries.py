"""Queries that run each operator on the corpus tables, as functions of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Where a result can be expressed
in plain DuckDB SQL, the reference SQL is defined next to the query as an independent check.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import with_benchmark_matches
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.language_id import fit_language_filters, with_languages
from tillhouse.llm.neighbours import CollisionSearch
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.quality import fit_quality_model, with_quality_scores
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.token_counts import UnigramVocabulary, with_token_counts
from tillhouse.llm.token_records import read_token_records, write_token_records
from tillhouse.llm.tokenization import resolve_tokenizer_path, with_token_ids
from tillhouse.llm.warc import chunk_pages, read_warc, summarize_records, write_warc
from tillhouse.runtime import new_workspace, repartition_small_input


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER following AS passage FROM places
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER following = 13),
repeated AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word passages duplicated from earlier documents, and hash the other words."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        window=13,
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM places QUALIFY place <= greatest(n - 4, 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle) GROUP BY 1, 2
    HAVING 100 * count(*) >= 85 * (min(a.n_shingles + b.n_shingles) - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return CollisionSearch(k=20).nearest(
        vectors.where(F.col("vec_id") % 20 == 0), vectors
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, and return each piece's placement and token id checksum."""
    tokenized_df = with_token_ids(
        _read_repartitioned_documents(spark, data_dir),
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    pieces = split_into_pieces(tokenized_df, capacity=4096)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        capacity=4096,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation, using a 32,000-token vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return with_token_counts(
        _read_repartitioned_documents(spark, data_dir), vocabulary
    ).select("doc_id", "n_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = _read_repartitioned_documents(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    prediction = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return with_quality_scores(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction
    )


def token_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents' token ids as binary records, then read back each record's offset, size and checksum."""
    output_dir = target or new_workspace(spark, "token-records")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_records(
        docs, output_dir, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents when fitting the filters."""
    docs = _read_repartitioned_documents(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    predictions_df = with_languages(
        docs, fit_language_filters(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with at most 20% of its words edited, and report the closest match."""
    matches_df = with_benchmark_matches(
        _read_repartitioned_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    closest_match = F.get("leaks", 0)
    return matches_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("edit_distance"),
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM grouped
"""


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicating payloads of 1000 bytes or more, then read and summarize each record."""
    output_dir = target or new_workspace(spark, "warc")
    write_warc(
        chunk_pages(read_corpus_table(spark, data_dir, "pages")),
        output_dir,
        datetime.now(UTC),
    )
    return summarize_records(read_warc(spark, output_dir)).drop("url")
