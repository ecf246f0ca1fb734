"""Bounded training samples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_LABELS = 1000


def labelled_sample(texts: DataFrame, labels: DataFrame, per_label: int, longest: int = 20_000) -> list[tuple[str, str]]:
    """(text, label) pairs: about ``per_label`` rows of each label, without repeated texts.

    ``texts`` holds ids and texts, ``labels`` ids and labels, in this order.  Rows are drawn by
    a hash of their id, so the same tables give the same sample.  Null labels
    and texts over ``longest`` characters are left out, which bounds what reaches the driver.  Of over
    1,000 different labels, only the first 1,000 in alphabetical order are learnt.
    """
    labels = labels.toDF("id", "label").select("id", F.col("label").cast("string")).where("id is not null and label is not null")
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().orderBy("label").limit(_MOST_LABELS).collect()}
    if not counts:
        return []
    # The whole hash as a place from 0 to 1, so that the share of a very common label is not rounded to nothing.
    place = F.xxhash64("id") / F.lit(2.0**64) + F.lit(0.5)
    shares = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, per_label / n))])
    drawn = labels.where(place <= shares[F.col("label")]).orderBy(F.xxhash64("id"), "id").limit(2 * per_label * len(counts))
    rows = texts.toDF("id", "text").where(F.length("text").between(1, longest)).join(F.broadcast(drawn), "id")
    return sorted({(row["text"], row["label"]) for row in rows.select("text", "label").collect()})
