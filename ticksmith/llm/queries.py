"""Jobs over the tables of a folder: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm import (
    chat_windows, decontaminate, jaccard_groups, katz, licence_scan, packing, piece_codec, repeats, secret_scan, spelling, toxicity, trie_dedup,
    turn_repair,
)
from ticksmith.llm.store import keep
from ticksmith.sources.tables import table


def fold(column: str, folds: int = 5) -> Column:
    """The fold of an id, the same wherever the row is stored."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 4-word shingles at a similarity of 0.85, with the smallest id of each component."""
    return jaccard_groups.similar_groups(table(spark, folder, "documents"), words=4, percent=85)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of all that have the same text."""
    return trie_dedup.exact_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from four of five folds of the labels."""
    docs = table(spark, folder, "documents")
    index = toxicity.fit(docs, table(spark, folder, "labels"), learn=fold("doc_id") != 0)
    return toxicity.score(docs.select("doc_id", "text"), index).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in runs of ten words that a benchmark item has too."""
    hits = decontaminate.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of each document, and whether decoding gives its text back."""
    docs = piece_codec.encoded(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "restored")


def secret_finds(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, by known patterns and by character models trained on the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    count = lambda kind: F.size(F.filter("finds", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda finds: F.array_join(F.transform(finds, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return secret_scan.scan(docs, model).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("finds", lambda x: x["kind"] != "random")), 256).alias("base_sha256"), listed("finds").alias("spans"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back: what each holds, and what its loss masks cover.

    A digest needs its conversation whole, so the turns are moved once, by conversation.
    """
    found = chat_windows.read_back(chat_windows.chat_windows(turns.repartition("conv_id")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars",
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document's text names."""
    return licence_scan.licence_notices(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licences")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of four of five folds of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = katz.train(docs.where(fold("doc_id") != 1))
    return katz.score(docs, model).select(
        "doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes when every string of 100 bytes stays only where it first occurs."""
    found = repeats.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens, with a checksum of their ids."""
    pieces = packing.packed(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The common form of each word of 7 letters or more that occurs at least twice in the texts."""
    return spelling.spelling_variants(spelling.word_counts(docs))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of the conversations, the cheapest edits that put it right, and a digest of the outcome.

    ``conversations`` lists the ids to report on, so that those without any turn are there too.
    """
    placed = keep(turn_repair.placed_turns(turns), "placed")
    read = turn_repair.read_through(turn_repair.repaired_turns(placed, turn_repair.cheapest_edits(placed)))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = conversations.select("conv_id").distinct().join(turn_repair.faults_found(placed), "conv_id", "left").join(read, "conv_id", "left")
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
