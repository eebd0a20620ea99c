"""Base images that spare many projects an install: greedy choice among sets of packages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut
from . import mining


def shared_images(sets: DataFrame, n_projects: int, min_share: float = 0.05, most: int = 10) -> DataFrame:
    """``image_no, packages, n_projects, n_spared``: up to ``most`` images, the most useful first.

    ``sets`` has one row of ``packages`` for each project. Candidates are the distinct sets left
    when only packages of at least ``min_share`` of all ``n_projects`` count. A project uses the
    largest chosen image whose packages it all needs. Each choice adds most to the installs that
    images spare; ties go to the smaller list. Projects with equal sets are counted together, and
    each candidate is compared only with the sets that hold its rarest package.
    """
    spark = sets.sparkSession
    own = sets.withColumn("project", F.monotonically_increasing_id()).select("project", F.explode("packages").alias("item"))
    own = cut(own)
    common = own.groupBy("item").agg(F.count_distinct("project").alias("n")).filter(F.col("n") >= min_share * n_projects)
    weighted = cut(own.join(common.select("item"), "item", "left_semi").groupBy("project")
                   .agg(F.array_sort(F.collect_set("item")).alias("items")).groupBy("items").agg(F.count("*").alias("weight")))
    fits = cut(mining.containing_sets(weighted.select("items"), weighted)
               .select(F.col("items").alias("image"), F.col("b_items").alias("items"), "weight"))
    used = weighted.select("items", F.lit(0).alias("spared"))
    chosen = []
    for number in range(1, most + 1):
        gain = F.greatest(F.size("image") - F.col("spared"), F.lit(0)) * F.col("weight")
        best = (fits.join(used, "items").groupBy("image").agg(F.sum("weight").alias("n_projects"), F.sum(gain).alias("n_spared"))
                .filter("n_spared > 0").orderBy(F.desc("n_spared"), "image").first())
        if best is None:
            break
        chosen.append((number, best.image, best.n_projects, best.n_spared))
        fitting = fits.filter(F.col("image") == F.lit(best.image)).select("items", F.size("image").alias("size"))
        used = cut(used.join(fitting, "items", "left").select("items", F.greatest("spared", F.coalesce("size", F.lit(0))).alias("spared")))
    return spark.createDataFrame(chosen, "image_no int, packages array<string>, n_projects long, n_spared long")
