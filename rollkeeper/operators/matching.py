"""Record linkage on the register: the same person under several voter ids,
and surname classes for surnames the statistics list does not have.

Both block records on a normalised key and aggregate per block; no pair of
records is ever formed, so a crowded block costs one row per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig
from rollkeeper.functions.scoring import share
from rollkeeper.operators.graph import connected_components, with_component_size

# Accented capitals and their unaccented letters, for folding names.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöøùúûüý"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUYaaaaaaceeeeiiiinoooooouuuuy"


def fold_name(c: Column) -> Column:
    """Upper case, accents removed, runs of spaces, hyphens and apostrophes
    dropped: 'Muñoz', "O'NEIL-SMITH " -> 'MUNOZ', 'ONEILSMITH'."""
    return F.nullif(F.regexp_replace(F.upper(F.translate(F.trim(c), ACCENTED, UNACCENTED)), r"[\s'\-.]", ""),
                    F.lit(""))


def duplicate_persons(records: DataFrame, work_dir: str) -> DataFrame:
    """Voter ids that describe the same person.

    Two records match when their folded first and last names and birth year
    agree and they share a residential address id or a phone number.
    Matches chain: the result groups ids into connected components.  Output:
    VOTER_ID, person_id (smallest id of the group), ids (group size), for
    groups of two or more ids."""
    first, last, year = fold_name(F.col("FIRST_NAME")), fold_name(F.col("LAST_NAME")), F.col("BIRTH_YEAR")
    known = first.isNotNull() & last.isNotNull() & year.isNotNull() & (year > 0)
    who = F.when(known, F.concat_ws("|", first, last, year.cast("string")))
    path = f"{work_dir}/named_records"
    (records.select("VOTER_ID", who.alias("who"), "ADDRESS_LIBRARY_ID", "PHONE_NUM")
     .where(F.col("who").isNotNull() & F.col("VOTER_ID").isNotNull())
     .write.mode("overwrite").parquet(path))
    named = records.sparkSession.read.parquet(path)
    blocks = named.select("VOTER_ID", F.concat(F.lit("A|"), F.col("who"), F.lit("|"),
                                               F.col("ADDRESS_LIBRARY_ID").cast("string")).alias("group_key")) \
        .unionByName(named.select("VOTER_ID", F.concat(F.lit("P|"), F.col("who"), F.lit("|"),
                                                      F.col("PHONE_NUM")).alias("group_key")))
    # Keep only blocks that hold two or more distinct ids.
    shared = (blocks.where(F.col("group_key").isNotNull()).distinct()
              .groupBy("group_key").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") > 1).select("group_key"))
    members = blocks.join(shared, "group_key", "left_semi")
    nodes = members.select("VOTER_ID").distinct()
    comps = with_component_size(connected_components(members, nodes, work_dir))
    return comps.select("VOTER_ID", F.col("component_id").alias("person_id"),
                        F.col("component_size").alias("ids"))


def unlisted_surname_classes(surnames: DataFrame, stats: DataFrame,
                             cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated class for each distinct surname absent from the list.

    1. 'folded': the surname matches a listed one after folding case and
       accents ('Muñoz' -> 'MUNOZ'); that surname's class.
    2. 'soundex': otherwise, listed surnames with the same Soundex code,
       their shares averaged weighted by their counts, then the same
       threshold rule as listed surnames.
    3. 'none': no similar listed surname; RACE is null.

    Output: LAST_NAME, RACE, method, similar (listed surnames used)."""
    listed = stats.select(F.col("name"), F.col("count").cast("double").alias("w"),
                          *[share(c).alias(c) for _, c in cfg.surname_classes])
    wanted = (surnames.where(F.col(cfg.surname_column).isNotNull())
              .select(F.col(cfg.surname_column).alias("LAST_NAME")).distinct()
              .join(stats.select(F.col("name").alias("LAST_NAME")), "LAST_NAME", "left_anti"))

    def label(prefix: str = "") -> Column:
        expr = None
        for lab, c in cfg.surname_classes:
            cond = F.col(prefix + c) >= cfg.surname_threshold
            expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
        return expr.otherwise(cfg.surname_fallback)

    folded = (listed.withColumn("fold", fold_name(F.col("name")))
              .groupBy("fold").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("similar"),
                                   *[F.min_by(c, "name").alias(c) for _, c in cfg.surname_classes]))
    by_code = (listed.withColumn("code", F.soundex(F.col("name")))
               .groupBy("code")
               .agg(F.count(F.lit(1)).alias("similar"),
                    *[(F.sum(F.col(c) * F.col("w")) / F.sum(F.when(F.col(c).isNotNull(), F.col("w")))).alias(c)
                      for _, c in cfg.surname_classes]))
    candidates = (wanted.withColumn("fold", fold_name(F.col("LAST_NAME")))
                  .withColumn("code", F.soundex(F.col("fold"))))
    f = folded.select("fold", F.col("similar").alias("f_similar"),
                      *[F.col(c).alias("f_" + c) for _, c in cfg.surname_classes])
    s = by_code.select("code", F.col("similar").alias("s_similar"),
                       *[F.col(c).alias("s_" + c) for _, c in cfg.surname_classes])
    joined = candidates.join(f, "fold", "left").join(s, "code", "left")
    method = (F.when(F.col("f_similar").isNotNull(), "folded")
              .when(F.col("s_similar").isNotNull(), "soundex").otherwise("none"))
    race = (F.when(F.col("f_similar").isNotNull(), label("f_"))
            .when(F.col("s_similar").isNotNull(), label("s_")))
    similar = F.coalesce(F.col("f_similar"), F.col("s_similar"), F.lit(0)).cast("bigint")
    return joined.select("LAST_NAME", race.alias("RACE"), method.alias("method"), similar.alias("similar"))
