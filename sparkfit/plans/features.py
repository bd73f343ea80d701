"""Feature engineering: every statistic is fitted on training rows and applied to all rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.dates import date_parts, decimal_year_to_date
from sparkfit.functions.expressions import (
    all_finite,
    number,
    quoted,
    text,
    array_from_columns,
)
from sparkfit.functions.polynomials import polynomial_terms
from sparkfit.operators.features import (
    Clipper,
    CorrelationSelector,
    FeatureEstimator,
    FeatureTransformer,
    Imputer,
    Interactions,
    MinMaxScaler,
    TargetEncoder,
    VarianceSelector,
)
from sparkfit.operators.quantiles import approximate_quantiles
from sparkfit.operators.statistics import compute_column_statistics
from sparkfit.plans.inputs import (
    IS_TRAIN,
    label_answered_contacts,
    load_labelled_features,
)
from sparkfit.runtime.folders import resolve_output_folder
from sparkfit.runtime.frames import create_small_dataframe
from sparkfit.runtime.patterns import run_concurrently
from sparkfit.sources.tables import FEATURES, FLOWER_MEASURES, HOME_MEASURES, read_table


def _load_unlabelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows").drop("response", "target")


def impute_median_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null features with the labelled rows' exact medians, and flag what was missing."""
    imputer_model = Imputer(FEATURES, add_indicator=True).fit(
        load_labelled_features(spark, data_dir)
    )
    return imputer_model.transform(_load_unlabelled_features(spark, data_dir))


def impute_mean_mode_constant(
    spark: SparkSession,
    data_dir: str,
    strategies: Sequence[str] = ("mean", "mode", "constant"),
) -> DataFrame:
    """Impute numeric campaign contact columns with each strategy and union the results."""
    columns = ["age", "balance", "duration", "pdays", "old_rating"]
    contacts_df = read_table(spark, data_dir, "campaign_contacts")

    def impute(imputer: Imputer) -> DataFrame:
        imputed_df = imputer.fit(contacts_df.filter("y IS NOT NULL")).transform(
            contacts_df
        )
        return imputed_df.selectExpr(
            f"{text(imputer.strategy)} AS strategy", "contact_id", *columns
        )

    imputers = [Imputer(columns, strategy) for strategy in strategies]
    return reduce(DataFrame.union, run_concurrently(spark, impute, imputers))


def clip_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp features to 1.5 interquartile ranges beyond the labelled rows' exact quartiles."""
    clipper_model = Clipper(FEATURES, count_column="clipped").fit(
        load_labelled_features(spark, data_dir)
    )
    return clipper_model.transform(_load_unlabelled_features(spark, data_dir))


def clip_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip floating-point home features to the training set's 1st and 99th percentiles."""
    sales_df = read_table(spark, data_dir, "home_deals").drop("transaction_date")
    clipper = Clipper(
        method="percentile", count_column="clipped", exclude=["unit_price"]
    )
    return clipper.fit(sales_df.filter(IS_TRAIN)).transform(
        sales_df.drop("source_file")
    )


def approx_cleaning_statistics(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each feature's median and clipping bounds within ``rank_error`` in one pass."""
    probabilities = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    df = load_labelled_features(spark, data_dir)
    quantiles_df = approximate_quantiles(df, FEATURES, probabilities, rank_error)
    margin = f"{number(Clipper.iqr_multiplier)} * (p75 - p25)"
    return quantiles_df.selectExpr(
        "*", f"p25 - {margin} AS iqr_lower", f"p75 + {margin} AS iqr_upper"
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the home measurements so that the training set spans [0, 1]."""
    sales_df = read_table(spark, data_dir, "home_deals")
    return (
        MinMaxScaler(HOME_MEASURES).fit(sales_df.filter(IS_TRAIN)).transform(sales_df)
    )


@dataclass
class MeanCenterer(FeatureEstimator):
    """Custom estimator that computes a column's mean for centering."""

    column: str
    output: str

    def _fit(self, df: DataFrame) -> MeanCentererModel:
        mean = compute_column_statistics(df, [self.column])[self.column].mean
        return MeanCentererModel(self.column, self.output, mean)


@dataclass
class MeanCentererModel(FeatureTransformer):
    """Model fitted by ``MeanCenterer`` that subtracts the training mean from a column."""

    column: str
    output: str
    mean: float | None

    def _transform(self, df: DataFrame) -> DataFrame:
        centered_expr = f"{quoted(self.column)} - {number(self.mean)}"
        return df.selectExpr("*", f"{centered_expr} AS {quoted(self.output)}")


def feature_chain_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a pipeline of built-in and custom stages, save it, and apply the reloaded model."""
    path = (
        resolve_output_folder(spark, output_dir, "feature_chain_roundtrip") / "chain"
    ).path
    columns = ["feature_1", "feature_2"]
    centerer = MeanCenterer("feature_1_x_feature_2", "product_centered")
    pipeline = Pipeline(
        stages=[Imputer(columns), Clipper(columns), Interactions(columns), centerer]
    )
    pipeline.fit(load_labelled_features(spark, data_dir).select(*columns)).save(path)
    df = read_table(spark, data_dir, "feature_rows").select("row_id", *columns)
    return PipelineModel.load(path).transform(df)


def interaction_features(
    spark: SparkSession, data_dir: str, degree: int = 3
) -> DataFrame:
    """Generate pairwise interaction terms and powers of the first three features."""
    expanded_df = Interactions(FEATURES[:3], degree).transform(
        _load_unlabelled_features(spark, data_dir)
    )
    return expanded_df.drop(*FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows and assemble float32 feature vectors with a trailing bias term of 1."""
    complete_df = read_table(spark, data_dir, "feature_rows").dropna(
        subset=[*FEATURES, "target"]
    )
    features_expr = f"{array_from_columns(FEATURES, 'float', bias=True)} AS features"
    return complete_df.selectExpr("row_id", features_expr, "target")


def polynomial_basis(spark: SparkSession, data_dir: str, degree: int = 5) -> DataFrame:
    """Expand the flower measurements into all monomials up to ``degree``, lowest degree first."""
    flowers_df = read_table(spark, data_dir, "flower_samples").filter(
        all_finite(FLOWER_MEASURES)
    )
    return flowers_df.selectExpr(
        "sample_id", f"{polynomial_terms(FLOWER_MEASURES, degree)} AS terms"
    )


def target_encode(
    spark: SparkSession, data_dir: str, smoothing: float = 1.0
) -> DataFrame:
    """Target-encode each contact's job and branch with the smoothed positive response rate."""
    contacts_df = read_table(spark, data_dir, "campaign_contacts")
    encoder_model = TargetEncoder(["job", "branch"], "label", smoothing).fit(
        label_answered_contacts(contacts_df)
    )
    return encoder_model.transform(contacts_df).select(
        "contact_id", *encoder_model.outputs
    )


def decimal_year_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale's decimal year to a calendar date and extract its date parts."""
    dates_df = read_table(spark, data_dir, "home_deals").selectExpr(
        "deal_no", f"{decimal_year_to_date('transaction_date')} AS deal_date"
    )
    return dates_df.selectExpr("*", *date_parts("deal_date", prefix="deal_"))


def select_by_variance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.01,
) -> DataFrame:
    """Report each feature's variance and write the table without low-variance features."""
    out = resolve_output_folder(spark, output_dir, "select_by_variance")
    df = read_table(spark, data_dir, "feature_rows")
    selector = VarianceSelector(FEATURES, threshold).fit(df)
    out.write_table("reduced", selector.transform(df))
    return create_small_dataframe(
        spark,
        (
            (name, *score, name in selector.selected)
            for name, score in selector.scores.items()
        ),
        "feature string, finite_rows bigint, variance double, selected boolean",
    )


def select_by_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, keep: int = 5
) -> DataFrame:
    """Rank features by target correlation and write the table with the top ``keep`` features."""
    out = resolve_output_folder(spark, output_dir, "select_by_correlation")
    df = read_table(spark, data_dir, "feature_rows")
    selector = CorrelationSelector("target", FEATURES, keep).fit(df)
    out.write_table("reduced", selector.transform(df))
    ranking = enumerate(selector.scores.items(), start=1)
    return create_small_dataframe(
        spark,
        (
            (name, *score, rank, name in selector.selected)
            for rank, (name, score) in ranking
        ),
        "feature string, pair_rows bigint, correlation double, rank int, selected boolean",
    )
