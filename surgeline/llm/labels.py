"""Bounded samples of labelled texts for fitting a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, label) of up to ``per_class`` documents with label 0 and as many
    with label 1, the first by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and the column ``label``; labels
    other than 0 and 1, and rows without an id, are left out. Only the chosen
    ids, whose number is bounded, are broadcast to the scan of the texts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    return docs.select("doc_id", "text").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "text", "label")


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0):
    """Whether a document belongs to the fold kept out of training, by the
    CRC-32 of its id written as text; a null id belongs to no fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))
