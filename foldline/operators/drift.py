"""Detect brightness drift between uploads and a model's training images.

Each side is aggregated to a histogram of at most 256 bins before the comparison, which avoids an image-level join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BRIGHTNESS_LEVELS = 256


def compute_brightness_histograms(
    images: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Build a struct per group: image count ``n``, ``mean`` brightness, and cumulative counts ``up_to`` each level."""
    level_counts = (
        images.groupBy(*group_cols, "brightness")
        .agg(F.count("brightness").alias("n"))
        .filter(F.col("n") > 0)
    )
    histograms = level_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("brightness")) / F.sum("n")).alias("mean"),
        F.collect_list(F.struct("brightness", "n")).alias("bins"),
    )

    def count_up_to(level: Column) -> Column:
        included_bins = F.filter("bins", lambda entry: entry.brightness <= level)
        return F.aggregate(
            included_bins, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry.n
        )

    cumulative = F.transform(
        F.sequence(F.lit(0), F.lit(_BRIGHTNESS_LEVELS - 1)), count_up_to
    )
    return histograms.select(
        *group_cols, F.struct("n", "mean", cumulative.alias("up_to")).alias(output_col)
    )


def compare_histograms(observed: Column, baseline: Column) -> list[Column]:
    """Return drift metrics for two histograms.

    These are their counts and means, the number of images darker than every baseline image, and the
    Kolmogorov-Smirnov distance.
    """
    darker_counts = F.zip_with(
        observed.up_to,
        baseline.up_to,
        lambda obs, base: F.when(base == 0, obs).otherwise(0),
    )
    cdf_gaps = F.zip_with(
        observed.up_to,
        baseline.up_to,
        lambda obs, base: F.abs(obs / observed.n - base / baseline.n),
    )
    return [
        observed.n.alias("n_uploads"),
        F.zeroifnull(baseline.n).alias("n_baseline"),
        observed.mean.alias("upload_brightness"),
        baseline.mean.alias("baseline_brightness"),
        F.array_max(darker_counts).alias("n_darker"),
        F.array_max(cdf_gaps).alias("distance"),
    ]
