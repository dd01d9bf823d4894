"""Delivery-time model: ridge regression of log delivery hours.

Fitting never moves rows to the driver. Preprocessing statistics (medians,
modes, means, deviations, category levels) are aggregates, and the regression
needs only the cross-product sums of ``z = [1, x, y]`` per cross-validation
fold, which tasks multiply batch by batch. Every
penalty and every fold is then solved from those feature-sized matrices on the
driver. Scoring is a single linear ``Column`` expression.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.functions.columns import flag
from dcflow.functions.stats import describe, equal_width_histogram, exact_quantiles
from dcflow.operators.facts import assignment_candidates

MIN_HOURS_EXCLUSIVE = 0.0
MAX_HOURS = 240.0
TRAIN_SHARE = 0.8
FOLDS = 5

# Penalties searched by the analysis preset.
ANALYSIS_ALPHAS = (0.01, 0.1, 1.0, 3.0, 10.0, 30.0, 100.0)
# The policy preset searches ten log-spaced penalties from 0.01 to 100.
POLICY_ALPHAS = tuple(float(a) for a in np.logspace(-2, 2, 10))

SAMPLE_NUMERIC = (
    "remote_fulfillment_flag", "promise_days", "promise_missing_flag", "quantity", "discount_rate",
    "package_count", "package_missing_flag", "inventory_at_fulfillment_dc",
    "num_available_dcs_in_region", "plus", "user_level", "purchase_power", "city_level",
)
INTERACTIONS = (
    "remote_x_inventory_at_fulfillment_dc", "remote_x_package_count",
    "remote_x_promise_days", "remote_x_sku_type_3p",
)
NUMERIC_FEATURES = SAMPLE_NUMERIC + INTERACTIONS
CATEGORICAL_FEATURES = ("sku_type", "destination_region_id")

# Name fragments marking the features the coefficient report focuses on.
FOCUS_PATTERNS = (
    "remote_fulfillment_flag", "inventory_at_fulfillment_dc", "num_available_dcs_in_region",
    "package_count", "promise_days", "remote_x_", "sku_type",
)

SAMPLE_COLUMNS = (
    "order_line_id", "hours_to_delivery", "remote_fulfillment_flag", "promise_days", "quantity",
    "discount_rate", "package_count", "inventory_at_fulfillment_dc", "num_available_dcs_in_region",
    "plus", "user_level", "purchase_power", "city_level", "destination_region_id", "sku_type",
    "promise_missing_flag", "package_missing_flag", "region_missing_flag", "log_hours_to_delivery",
)

# What the model and the policies read of an order line with its stock features and lists of DCs.
LINE_COLUMNS = (
    "order_line_id", "order_date", "hours_to_delivery", "delivery_logged_flag", "remote_fulfillment_flag", "dc_ori", "dc_des",
    "promise_days", "quantity", "discount_rate", "package_count", "inventory_at_dc_ori", "num_available_dcs_in_region",
    "plus", "user_level", "purchase_power", "city_level", "destination_region_id", "type", "type_sku", "_stocked_dcs", "_region_dcs",
)

# Line attributes a candidate DC takes from the modeling sample when scored.
CANDIDATE_LINE_ATTRIBUTES = (
    "quantity", "discount_rate", "promise_days", "plus", "user_level", "purchase_power",
    "city_level", "num_available_dcs_in_region", "package_count", "sku_type",
)


@dataclass(frozen=True)
class Preset:
    """Choices that differ between the analysis model and the policy-study model."""

    name: str
    alphas: tuple[float, ...]
    sku_type_from_order: bool  # False: the product's type; True: the order line's type
    region_as_text: bool
    recompute_remote: bool
    require_logged: bool


ANALYSIS = Preset("analysis", ANALYSIS_ALPHAS, False, False, False, True)
POLICY = Preset("policy", POLICY_ALPHAS, True, True, True, False)


def _missing(c: str) -> Column:
    return F.col(c).isNull().cast("long")


def sku_type(preset: Preset = ANALYSIS) -> Column:
    """Whether a line's product is sold by the platform (1P) or by a seller (3P)."""
    code = F.col("type") if preset.sku_type_from_order else F.col("type_sku")
    return F.when(code == 1, F.lit("1P")).when(code == 2, F.lit("3P")).otherwise(F.lit("Unknown"))


def line_features(lines: DataFrame, preset: Preset = ANALYSIS) -> DataFrame:
    """Numeric features, missing flags and log target of order lines, delivered or not."""
    remote = (
        flag(F.col("dc_ori") != F.col("dc_des")) if preset.recompute_remote else F.col("remote_fulfillment_flag")
    )
    region = F.col("destination_region_id")
    df = lines.select(
        "order_line_id",
        "hours_to_delivery",
        remote.alias("remote_fulfillment_flag"),
        "promise_days", "quantity", "discount_rate", "package_count",
        F.col("inventory_at_dc_ori").alias("inventory_at_fulfillment_dc"),
        "num_available_dcs_in_region", "plus", "user_level", "purchase_power", "city_level",
        (region.cast("string") if preset.region_as_text else region).alias("destination_region_id"),
        sku_type(preset).alias("sku_type"),
    )
    df = df.withColumns(
        {
            "promise_missing_flag": _missing("promise_days"),
            "package_missing_flag": _missing("package_count"),
            "region_missing_flag": _missing("destination_region_id"),
            "log_hours_to_delivery": F.log1p("hours_to_delivery"),
        }
    )
    return df.select(*SAMPLE_COLUMNS)


def in_sample(preset: Preset = ANALYSIS) -> Column:
    """Whether a line belongs to the modeling sample."""
    hours = F.col("hours_to_delivery")
    cond = (hours > MIN_HOURS_EXCLUSIVE) & (hours <= MAX_HOURS)
    return cond & (F.col("delivery_logged_flag") == 1) if preset.require_logged else cond


def modeling_sample(lines: DataFrame, preset: Preset = ANALYSIS) -> DataFrame:
    """Features of delivered lines with 0 < hours <= 240."""
    return line_features(lines.where(in_sample(preset)), preset)


def hash_digits(col: str, start: int) -> Column:
    """Integer value of 8 hex digits of md5(col), starting at ``start`` (1-based)."""
    return F.conv(F.substring(F.md5(F.col(col).cast("string")), start, 8), 16, 10).cast("long")


def is_train(col: str = "order_line_id") -> Column:
    """Stable split: first 8 hex digits of md5(id) mod 10 below 8 means train."""
    return (hash_digits(col, 1) % 10) < int(TRAIN_SHARE * 10)


def fold_of(col: str = "order_line_id") -> Column:
    """Cross-validation fold from other hex digits of the same hash, independent of row order."""
    return (hash_digits(col, 9) % FOLDS).cast("int")


def add_interactions(df: DataFrame) -> DataFrame:
    """3P flag and remote-flag products, computed before filling (so null stays null)."""
    df = df.withColumn("sku_type_3p_flag", (F.col("sku_type") == "3P").cast("double"))
    r = F.col("remote_fulfillment_flag")
    return df.withColumns(
        {
            "remote_x_inventory_at_fulfillment_dc": r * F.col("inventory_at_fulfillment_dc"),
            "remote_x_package_count": r * F.col("package_count"),
            "remote_x_promise_days": r * F.col("promise_days"),
            "remote_x_sku_type_3p": r * F.col("sku_type_3p_flag"),
        }
    )


@dataclass
class RidgeModel:
    """Fitted preprocessing and coefficients; small enough to keep as JSON."""

    preset: str
    alpha: float
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    modes: dict[str, str]
    levels: dict[str, list[str]]
    intercept: float
    coef_numeric: dict[str, float]
    coef_levels: dict[str, list[float]]
    cv_r2: dict[str, float] = field(default_factory=dict)
    train_rows: int = 0
    test_rows: int = 0

    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in NUMERIC_FEATURES]
        for c in CATEGORICAL_FEATURES:
            names += [f"cat__{c}_{lvl}" for lvl in self.levels[c]]
        return names

    def coefficients(self) -> list[float]:
        vals = [self.coef_numeric[c] for c in NUMERIC_FEATURES]
        for c in CATEGORICAL_FEATURES:
            vals += self.coef_levels[c]
        return vals

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> RidgeModel:
        return RidgeModel(**json.loads(text))

    def with_coefficients(self, intercept: float, weights: np.ndarray) -> RidgeModel:
        """The same preprocessing with other coefficients, given in feature order."""
        at = np.cumsum([len(NUMERIC_FEATURES), *[len(self.levels[c]) for c in CATEGORICAL_FEATURES]])
        numeric, *groups = np.split(weights, at[:-1])
        return replace(
            self, intercept=float(intercept), coef_numeric=dict(zip(NUMERIC_FEATURES, numeric.tolist(), strict=True)),
            coef_levels={c: g.tolist() for c, g in zip(CATEGORICAL_FEATURES, groups, strict=True)},
        )

    # -- scoring ------------------------------------------------------------

    def design_columns(self) -> list[Column]:
        """Filled, scaled numeric columns and one-hot indicators, in feature order."""
        cols = []
        for c in NUMERIC_FEATURES:
            filled = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            cols.append((filled - F.lit(self.means[c])) / F.lit(self.scales[c]))
        for c in CATEGORICAL_FEATURES:
            filled = F.coalesce(F.col(c).cast("string"), F.lit(self.modes[c]))
            cols += [(filled == F.lit(lvl)).cast("double") for lvl in self.levels[c]]
        return cols

    def log_prediction(self) -> Column:
        terms = [F.lit(w) * x for w, x in zip(self.coefficients(), self.design_columns())]
        return F.lit(self.intercept) + sum(terms[1:], terms[0])

    def predicted_hours(self) -> Column:
        return F.greatest(F.expm1(self.log_prediction()), F.lit(0.0))


def _preprocessing(train: DataFrame) -> tuple[dict, dict, dict, dict, dict]:
    stacked = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES])
        ).alias("_f")
    ).select("_f.*")
    med_rows = exact_quantiles(stacked, ["feature"], "value", {"median": 0.5}).collect()
    medians = {c: 0.0 for c in NUMERIC_FEATURES}
    medians.update({r["feature"]: float(r["median"]) for r in med_rows})

    modes, levels = {}, {}
    for c in CATEGORICAL_FEATURES:
        numeric = dict(train.dtypes)[c] != "string"
        counts = train.where(F.col(c).isNotNull()).groupBy(c).count().limit(100_001).collect()
        if len(counts) > 100_000:
            raise ValueError(f"category {c} has too many levels to encode")
        if not counts:
            modes[c] = "missing"
        else:
            key = (lambda r: (-r["count"], float(r[c]))) if numeric else (lambda r: (-r["count"], str(r[c])))
            best = sorted(counts, key=key)[0][c]
            modes[c] = str(int(best)) if numeric else str(best)
        values = [r[c] for r in counts]
        ordered = sorted(values, key=float) if numeric else sorted(values, key=str)
        lv = [str(int(v)) if numeric else str(v) for v in ordered]
        if modes[c] not in lv:
            lv.append(modes[c])
        levels[c] = lv

    filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(c) for c in NUMERIC_FEATURES]
    mv = train.select(*filled).agg(
        *[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_FEATURES],
    ).first()
    means = {c: float(mv[f"m_{c}"] or 0.0) for c in NUMERIC_FEATURES}
    scales = {c: (float(mv[f"s_{c}"]) if mv[f"s_{c}"] else 1.0) for c in NUMERIC_FEATURES}
    scales = {c: (s if s > 0 else 1.0) for c, s in scales.items()}
    return medians, means, scales, modes, levels


def unfitted(train: DataFrame, name: str) -> RidgeModel:
    """A model with filling, scaling and category levels taken from training rows, and no coefficients yet."""
    medians, means, scales, modes, levels = _preprocessing(train)
    return RidgeModel(name, 0.0, medians, means, scales, modes, levels, 0.0,
                      {c: 0.0 for c in NUMERIC_FEATURES}, {c: [0.0] * len(levels[c]) for c in CATEGORICAL_FEATURES})


def _gram_by_fold(train: DataFrame, design: list[Column], target: str) -> dict[int, np.ndarray]:
    """Sum of z z' per fold for z = [1, x, y]: tasks multiply whole batches, only their sums are shuffled."""
    m = len(design) + 2
    rows = train.select(fold_of().alias("fold"), F.array(F.lit(1.0), *design, F.col(target).cast("double")).alias("z"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, m, m))
        for batch in batches:
            z, fold = batch.column("z").flatten().to_numpy().reshape(-1, m), batch.column("fold").to_numpy()
            for k in range(FOLDS):
                own = z[fold == k]
                total[k] += own.T @ own
        fold, place = np.divmod(np.arange(total.size), m * m)
        yield pa.RecordBatch.from_pydict({"fold": fold, "place": place, "value": total.ravel()})

    sums = rows.mapInArrow(add, "fold long, place long, value double").groupBy("fold", "place").agg(F.sum("value")).collect()
    out: dict[int, np.ndarray] = {}
    for fold, place, value in sums:
        out.setdefault(fold, np.zeros(m * m))[place] = value
    return {k: g.reshape(m, m) for k, g in sorted(out.items()) if g[0]}


def _solve(g: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Ridge with unpenalized intercept from a gram matrix of [1, x, y]."""
    n = g[0, 0]
    sx, sy = g[0, 1:-1], g[0, -1]
    sxx, sxy = g[1:-1, 1:-1], g[1:-1, -1]
    mx, my = sx / n, sy / n
    cxx = sxx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    w = np.linalg.solve(cxx + alpha * np.eye(len(mx)), cxy)
    return float(my - mx @ w), w


def _r2_on(g: np.ndarray, b: float, w: np.ndarray) -> float:
    n = g[0, 0]
    sx, sy, syy = g[0, 1:-1], g[0, -1], g[-1, -1]
    sxx, sxy = g[1:-1, 1:-1], g[1:-1, -1]
    sse = syy - 2 * b * sy - 2 * w @ sxy + n * b * b + 2 * b * (w @ sx) + w @ sxx @ w
    sst = syy - sy * sy / n
    return float(1.0 - sse / sst) if sst > 0 else float("nan")


def fit(sample: DataFrame, preset: Preset = ANALYSIS) -> RidgeModel:
    """Fit filling, scaling, encoding and the ridge penalty by five-fold CV on training rows."""
    df = add_interactions(sample).withColumn("_train", is_train())
    train = df.where("_train")
    counts = df.agg(F.count_if("_train").alias("tr"), F.count_if(~F.col("_train")).alias("te")).first()
    stub = unfitted(train, preset.name)
    grams = _gram_by_fold(train, stub.design_columns(), "log_hours_to_delivery")
    total = sum(grams.values())
    cv = {}
    for alpha in preset.alphas:
        scores = []
        for k, gk in grams.items():
            b, w = _solve(total - gk, alpha)
            scores.append(_r2_on(gk, b, w))
        cv[repr(float(alpha))] = float(np.mean(scores))
    best = max(preset.alphas, key=lambda a: (cv[repr(float(a))], -a))
    fitted = stub.with_coefficients(*_solve(total, best))
    return replace(fitted, alpha=float(best), cv_r2=cv, train_rows=int(counts["tr"]), test_rows=int(counts["te"]))


def test_predictions(sample: DataFrame, model: RidgeModel) -> DataFrame:
    df = add_interactions(sample).where(~is_train())
    return df.select(
        "order_line_id",
        F.col("hours_to_delivery").alias("actual_hours"),
        model.predicted_hours().alias("predicted_hours"),
    ).withColumn("residual", F.col("actual_hours") - F.col("predicted_hours"))


def evaluation(sample: DataFrame, model: RidgeModel) -> DataFrame:
    """Holdout RMSE, MAE and R2 on the hours scale, with the chosen penalty."""
    pred = test_predictions(sample, model)
    err = F.col("residual")
    agg = pred.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(err * err).alias("_sse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop("actual_hours").alias("_var"),
    )
    return agg.select(
        F.lit(model.alpha).alias("alpha"),
        F.lit(model.train_rows).cast("long").alias("train_rows"),
        F.lit(model.test_rows).cast("long").alias("test_rows"),
        F.sqrt(F.col("_sse") / F.col("_n")).alias("rmse"),
        "mae",
        (F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("_n"))).alias("r2"),
    )


def alpha_search(spark: SparkSession, model: RidgeModel) -> DataFrame:
    rows = [(float(a), v, 1 if abs(float(a) - model.alpha) < 1e-12 else 0) for a, v in
            ((float(k), v) for k, v in model.cv_r2.items())]
    return spark.createDataFrame(rows, "alpha double, mean_cv_r2 double, chosen bigint").orderBy("alpha")


def coefficient_report(spark: SparkSession, model: RidgeModel) -> DataFrame:
    names, coefs = model.feature_names(), model.coefficients()
    order = sorted(range(len(names)), key=lambda i: (-abs(coefs[i]), names[i]))
    rows, focus_rank = [], 0
    for rank, i in enumerate(order, start=1):
        focus = any(p in names[i] for p in FOCUS_PATTERNS)
        if focus:
            focus_rank += 1
        fr = focus_rank if focus else None
        rows.append((names[i], coefs[i], abs(coefs[i]), rank, int(rank <= 25), int(focus), fr,
                     int(fr is not None and fr <= 30)))
    schema = ("feature string, coefficient double, abs_coefficient double, abs_rank bigint, in_top25 bigint, "
              "focus bigint, focus_rank bigint, in_focus30 bigint")
    return spark.createDataFrame(rows, schema)


def residual_histogram(sample: DataFrame, model: RidgeModel, bins: int = 40) -> DataFrame:
    return equal_width_histogram(test_predictions(sample, model), [], "residual", bins, "rows")


def target_profile(lines: DataFrame, sample: DataFrame) -> DataFrame:
    """Row counts through the filters and split, with summaries of hours and log hours."""
    tagged = sample.withColumn("_train", is_train())
    counts = tagged.agg(
        F.count(F.lit(1)).alias("sample_lines"),
        F.count_if("_train").cast("long").alias("train_lines"),
        F.count_if(~F.col("_train")).cast("long").alias("test_lines"),
    )
    raw = lines.agg(F.count(F.lit(1)).alias("raw_lines"))
    parts = []
    for measure in ("hours_to_delivery", "log_hours_to_delivery"):
        d = describe(sample, measure).withColumn("measure", F.lit(measure))
        parts.append(d)
    desc = parts[0].unionByName(parts[1])
    one = raw.withColumn("_one", F.lit(1)).join(counts.withColumn("_one", F.lit(1)), "_one")
    out = desc.withColumn("_one", F.lit(1)).join(one, "_one")
    return out.select(
        "measure", F.col("raw_lines").cast("long"), F.col("sample_lines").cast("long"), "train_lines",
        "test_lines", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def with_line_attributes(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Rows with the attributes that the modeling sample has of their lines."""
    attrs = sample.select("order_line_id", *CANDIDATE_LINE_ATTRIBUTES)
    return df.drop(*CANDIDATE_LINE_ATTRIBUTES).join(attrs, "order_line_id", "left")


def candidate_features(candidates: DataFrame, sample: DataFrame) -> DataFrame:
    """Candidates with line attributes from the modeling sample, unless they have them, and their own DC flags."""
    df = candidates.where(F.col("candidate_dc").isNotNull())
    if not set(CANDIDATE_LINE_ATTRIBUTES) <= set(df.columns):
        df = with_line_attributes(df, sample)
    df = df.withColumns(
        {
            "remote_fulfillment_flag": F.col("candidate_remote_flag"),
            "inventory_at_fulfillment_dc": F.col("inventory_available"),
        }
    )
    df = df.withColumns(
        {
            "promise_missing_flag": _missing("promise_days"),
            "package_missing_flag": _missing("package_count"),
            "region_missing_flag": _missing("destination_region_id"),
        }
    )
    return add_interactions(df)


SCORED_COLUMNS = (
    "order_line_id", "candidate_dc", "order_date", "dc_ori", "dc_des", "destination_region_id",
    "candidate_remote_flag", "inventory_available", "predicted_hours_to_delivery",
)


def score_candidates(candidates: DataFrame, sample: DataFrame, model: RidgeModel, package_median: float | None = None) -> DataFrame:
    """Predicted delivery hours for every candidate DC with a DC.

    A missing package count takes the modeling-sample median after the flags
    and products are formed, so they keep marking it as missing.
    """
    if package_median is None:
        row = exact_quantiles(sample, [], "package_count", {"m": 0.5}).first()
        package_median = row["m"] if row is not None else None
    df = candidate_features(candidates, sample)
    if package_median is not None:
        df = df.withColumn("package_count", F.coalesce(F.col("package_count").cast("double"), F.lit(float(package_median))))
    df = df.withColumn("predicted_hours_to_delivery", model.predicted_hours())
    return df.select(*SCORED_COLUMNS)


def score_lines(stocked_lines: DataFrame, sample: DataFrame, model: RidgeModel) -> DataFrame:
    """``score_candidates`` for all DCs of the lines' regions.

    Attributes are joined to the lines before these are expanded, so one row per
    line is shuffled, and of the stocked DCs only those of the line's region.
    """
    lines = stocked_lines.withColumn("_stocked_dcs", F.array_intersect("_stocked_dcs", "_region_dcs"))
    lines = with_line_attributes(lines, sample)
    return score_candidates(assignment_candidates(lines, CANDIDATE_LINE_ATTRIBUTES), sample, model)


def score_written_lines(lines: DataFrame, sample: DataFrame, model: RidgeModel) -> DataFrame:
    """``score_lines`` for lines with ``LINE_COLUMNS``, one per id, of which ``sample`` is the modeling sample.

    Such a line holds its own attributes, so nothing is joined or shuffled; a
    line outside the sample has none of them.
    """
    known = in_sample() & F.col("order_line_id").isNotNull()
    lines = lines.withColumn("sku_type", sku_type())
    lines = lines.withColumns({c: F.when(known, F.col(c)) for c in CANDIDATE_LINE_ATTRIBUTES})
    return score_candidates(assignment_candidates(lines, CANDIDATE_LINE_ATTRIBUTES), sample, model)


def save_model(spark: SparkSession, model: RidgeModel, path: str) -> None:
    """Write the fitted model as one JSON text row (shared storage, overwrite)."""
    spark.createDataFrame([(model.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_model(spark: SparkSession, path: str) -> RidgeModel:
    return RidgeModel.from_json(spark.read.text(path).first()["value"])
