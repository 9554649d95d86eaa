"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int | dict, max_chars: int,
                   id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], list, dict]:
    """About ``per_class`` texts (or so many per value) of every label value, with their labels, on the driver, and
    how many rows of each label there are in all.

    ``labels`` (id, label) says which rows may be learnt from.  Each class is
    thinned by a hash of the id, so the sample is the same on every run; texts
    over ``max_chars`` are not learnt from.  The sample's size is therefore
    bounded by classes x per_class x max_chars, whatever the input."""
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col)
    sizes = {r[0]: r[1] for r in usable.groupBy(label_col).count().collect()}
    if not sizes:
        return [], [], {}
    wanted = {k: per_class.get(k, 0) if isinstance(per_class, dict) else per_class for k in sizes}
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, wanted[k] / n)))])
    coin = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) / float(1 << 30)
    chosen = usable.where(coin < share[F.col(label_col)])  # at most a few thousand ids: small enough to broadcast
    rows = (docs.where(F.col(text_col).isNotNull() & (F.char_length(text_col) <= max_chars))
            .select(id_col, text_col).join(F.broadcast(chosen), id_col)
            .select(text_col, label_col, F.xxhash64(id_col).alias("order")).collect())
    rows.sort(key=lambda r: (r[2], r[0]))
    return [r[0] for r in rows], [r[1] for r in rows], sizes
