"""Finding the nine text fields of a sheet without a discovery reply.

``column_matches`` scores every column of every sheet against every field
from its header text and its data values, and accepts a (field,
column) pair when each is the other's best match. ``ColumnRoleModel`` learns
the same roles from sheets whose layout is standard: a multinomial naive
Bayes over header words and value shapes, trained with Spark aggregations,
and applied to the sheets whose layout moved.

Scores for the nine fields are computed as columns and unpivoted, so no
sheet column is ever paired with a field table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import MAPPED_FIELDS, STANDARD_POSITIONS
from ledgerflow.functions import clean_text
from ledgerflow.operators.sheets import HEADER_ROW, data_rows, header_cells
from ledgerflow.session import materialize

# Header spellings of each field, compared after lower-casing and keeping
# letters and digits only.
FIELD_ALIASES: dict[str, tuple[str, ...]] = {
    "workday_id": ("workdayid", "wdid", "workday", "employeeid", "wid"),
    "cap_center": ("capabilitycenter", "capabilitycentre", "capcenter", "department", "cc"),
    "legal_entity": ("legalentity", "entity", "company", "le"),
    "classification": ("classification", "type", "billability", "class"),
    "billed_status": ("billedstatus", "status", "billingstatus", "billed"),
    "ic_code": ("iccode", "ic", "intercompanycode", "intercompany"),
    "invoice_no": ("invoiceno", "invoicenumber", "invoice", "invno", "documentnumber"),
    "emp_no_ref": ("empref", "empnoref", "employeeref", "employeereference", "empnumberref"),
    "cap_center_ref": ("ccref", "capabilitycenterref", "capcenterref", "centreref", "capabilitycenter"),
}

# What values of each field look like (evidence, not rules).
FIELD_VALUES: dict[str, str] = {
    "workday_id": r"^[A-Za-z]+[0-9]{4,}$",
    "cap_center": r"(?i)delivery|centre|center",
    "legal_entity": r"^LE-",
    "classification": r"(?i)^(non[ -]?)?billable$",
    "billed_status": r"(?i)^(billed|unbilled|accruals?)$",
    "ic_code": r"^[A-Z]{2}_[A-Z0-9_]+$",
    "invoice_no": r"(?i)^inv",
    "emp_no_ref": r"^[0-9]{4,}$",
    "cap_center_ref": r"^R-[0-9]+$",
}

HEADER_WEIGHT = 1.0
VALUE_WEIGHT = 1.0
MIN_SCORE = 0.5
# When a header repeats within a sheet, the reference fields (which repeat
# an earlier field's header) lean to later copies and the others to the first.
REPEAT_BONUS = 0.25
REFERENCE_FIELDS = ("emp_no_ref", "cap_center_ref")


def normalized_header(header: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(header, F.lit(""))), "[^a-z0-9]", "")


def _header_score(norm: Column, field: str) -> Column:
    aliases = FIELD_ALIASES[field]
    exact = norm.isin(*aliases)
    first = F.lit(aliases[0])
    partial = (F.length(norm) >= 4) & (norm.contains(first) | first.contains(norm))
    return F.when(exact, F.lit(1.0)).when(partial, F.lit(0.5)).otherwise(F.lit(0.0))


def column_profiles(sheets: DataFrame) -> DataFrame:
    """Per sheet column: header, normalized header and the share of its
    non-empty data values that look like each field."""
    headers = header_cells(sheets).select("run_id", F.col("pos").cast("int").alias("pos"), "header")
    cells = data_rows(sheets).select("run_id", F.posexplode("cells").alias("pos", "value")).select(
        "run_id", F.col("pos").cast("int").alias("pos"), clean_text("value").alias("value"))
    shares = cells.groupBy("run_id", "pos").agg(*[
        F.avg(F.when(F.col("value") != F.lit(""), F.col("value").rlike(pattern).cast("double"))).alias(f"v_{field}")
        for field, pattern in FIELD_VALUES.items()])
    out = headers.join(shares, ["run_id", "pos"], "left").withColumn("norm", normalized_header(F.col("header")))
    same = Window.partitionBy("run_id", "norm")
    return out.withColumn("copies", F.count(F.lit(1)).over(same)).withColumn(
        "copy", F.row_number().over(same.orderBy("pos")) - F.lit(1))


def column_matches(sheets: DataFrame) -> DataFrame:
    """Per sheet: the position found for each field, with its score and header."""
    profiles = column_profiles(sheets)
    repeated = (F.col("copies") > 1) & (F.col("norm") != F.lit(""))

    def repeat_bonus(field: str) -> Column:
        prefers = F.col("copy") > 0 if field in REFERENCE_FIELDS else F.col("copy") == 0
        return F.when(repeated & prefers, F.lit(REPEAT_BONUS)).otherwise(F.lit(0.0))

    items = [
        F.struct(F.lit(field).alias("field"),
                 (F.lit(HEADER_WEIGHT) * _header_score(F.col("norm"), field)
                  + F.lit(VALUE_WEIGHT) * F.coalesce(F.col(f"v_{field}"), F.lit(0.0))
                  + repeat_bonus(field)).alias("score"))
        for field in MAPPED_FIELDS
    ]
    scores = profiles.select("run_id", "pos", "header", F.inline(F.array(*items)))
    return mutual_best(scores, "field", "pos", "score")


def mutual_best(scores: DataFrame, label: str, pos: str, score: str, min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs (label, pos) of a sheet where each is the other's best, ties to the lower position.

    Windows are per sheet and label or position, so each holds at most one
    sheet's columns.
    """
    by_label = Window.partitionBy("run_id", label).orderBy(F.col(score).desc(), F.col(pos).asc())
    by_pos = Window.partitionBy("run_id", pos).orderBy(F.col(score).desc(), F.col(label).asc())
    ranked = scores.withColumn("_bl", F.row_number().over(by_label)).withColumn("_bp", F.row_number().over(by_pos))
    best = ranked.where((F.col("_bl") == 1) & (F.col("_bp") == 1) & (F.col(score) >= F.lit(min_score)))
    return best.drop("_bl", "_bp")


# Learned roles --------------------------------------------------------------

OTHER = "other"
SMOOTHING = 1.0
# A header word counts as much as this many data values.
HEADER_FEATURE_WEIGHT = 25
# Scores are mean log-likelihoods per feature times this factor, so columns
# with many values do not saturate every posterior at 0 or 1.
TEMPER = 10.0
# Features are numbers below this, so the model has the same size however many words and shapes there are.
FEATURES = 4096
# A role is placed only where its posterior is at least this.
MIN_POSTERIOR = 0.5


def value_shape(value: Column) -> Column:
    """A value's shape: letters to 'a' or 'A', digits to '9', runs collapsed."""
    s = F.regexp_replace(value, "[A-Z]+", "A")
    s = F.regexp_replace(s, "[a-z]+", "a")
    s = F.regexp_replace(s, "[0-9]+", "9")
    return F.regexp_replace(s, "(.)\\1+", "$1")


def column_features(sheets: DataFrame) -> DataFrame:
    """Feature counts of every sheet column: (run_id, pos, feature, n).

    Features are the header's words and, over all data rows, the shapes of
    the column's values and its alphabetic values, each hashed to a number.
    """
    def number(text: Column) -> Column:
        return F.pmod(F.xxhash64(text), F.lit(FEATURES)).cast("int")

    headers = header_cells(sheets).select(
        "run_id", F.col("pos").cast("int").alias("pos"),
        F.explode(F.split(F.lower(F.coalesce(F.col("header"), F.lit("blank"))), "[^a-z0-9]+")).alias("w"))
    header_features = headers.where(F.col("w") != "").select(
        "run_id", "pos", number(F.concat(F.lit("h:"), F.col("w"))).alias("feature"),
        F.lit(HEADER_FEATURE_WEIGHT).cast("long").alias("n"))
    cells = data_rows(sheets).select("run_id", F.posexplode("cells").alias("pos", "value")).select(
        "run_id", F.col("pos").cast("int").alias("pos"), clean_text("value").alias("value"))
    cells = cells.where(F.col("value") != "")
    words = F.when(F.col("value").rlike("^[A-Za-z ]+$"), F.concat(F.lit("w:"), F.lower("value")))
    value_features = cells.select(
        "run_id", "pos", F.array_compact(F.array(F.concat(F.lit("s:"), value_shape(F.col("value"))), words))
        .alias("fs"))
    value_features = value_features.select("run_id", "pos", F.explode("fs").alias("text")).select(
        "run_id", "pos", number(F.col("text")).alias("feature")).groupBy(
        "run_id", "pos", "feature").agg(F.count(F.lit(1)).alias("n"))
    return header_features.unionByName(value_features)


def standard_roles(sheets: DataFrame) -> DataFrame:
    """Role of every column under the standard layout: (run_id, pos, role)."""
    roles = F.create_map(*[x for f, p in STANDARD_POSITIONS.items() for x in (F.lit(p), F.lit(f))])
    cols = header_cells(sheets).select("run_id", F.col("pos").cast("int").alias("pos"))
    return cols.withColumn("role", F.coalesce(F.element_at(roles, F.col("pos")), F.lit(OTHER)))


class ColumnRoleModel:
    """Multinomial naive Bayes over column features, fitted and applied on Spark.

    ``fit`` needs columns labelled with roles; the model is two small tables
    (role priors and per-role feature log-likelihoods) of at most ``FEATURES`` rows a
    role, so it is broadcast to the column features.
    """

    def __init__(self, priors: DataFrame, likelihoods: DataFrame, unseen: DataFrame):
        self.priors = priors
        self.likelihoods = likelihoods
        self.unseen = unseen

    @classmethod
    def fit(cls, features: DataFrame, labels: DataFrame) -> ColumnRoleModel:
        labelled = features.join(labels, ["run_id", "pos"])
        counts = labelled.groupBy("role", "feature").agg(F.sum("n").alias("c"))
        totals = counts.groupBy("role").agg(F.sum("c").alias("total"))
        likelihoods = counts.join(totals, "role").select(
            "role", "feature",
            F.log((F.col("c") + F.lit(SMOOTHING)) / (F.col("total") + F.lit(SMOOTHING * FEATURES))).alias("loglik"))
        unseen = totals.select("role", F.log(F.lit(SMOOTHING) / (F.col("total") + F.lit(SMOOTHING * FEATURES)))
                               .alias("unseen"))
        n_cols = labels.count()
        priors = labels.groupBy("role").agg(F.log(F.count(F.lit(1)) / F.lit(float(n_cols))).alias("logprior"))
        return cls(priors, likelihoods, unseen)

    def scores(self, features: DataFrame) -> DataFrame:
        """Posterior probability of every role for every column."""
        feats = features.withColumn("_n_total", F.sum("n").over(Window.partitionBy("run_id", "pos")))
        roles = self.priors.join(self.unseen, "role")
        known = feats.join(F.broadcast(self.likelihoods), "feature").groupBy("run_id", "pos", "role").agg(
            F.sum(F.col("n") * F.col("loglik")).alias("known"), F.sum("n").alias("n_known"))
        totals = feats.groupBy("run_id", "pos").agg(F.first("_n_total").alias("n_total"))
        role_names = [r["role"] for r in roles.select("role").collect()]
        grid = totals.select("run_id", "pos", "n_total", F.explode(F.array(*[F.lit(r) for r in role_names]))
                             .alias("role"))
        out = grid.join(roles, "role").join(known, ["run_id", "pos", "role"], "left")
        score = (F.col("logprior") + F.coalesce(F.col("known"), F.lit(0.0))
                 + (F.col("n_total") - F.coalesce(F.col("n_known"), F.lit(0))) * F.col("unseen"))
        out = out.select("run_id", "pos", "role", (score / F.col("n_total") * F.lit(TEMPER)).alias("raw"))
        col = Window.partitionBy("run_id", "pos")
        top = F.max("raw").over(col)
        norm = F.log(F.sum(F.exp(F.col("raw") - top)).over(col)) + top
        return out.select("run_id", "pos", "role", F.exp(F.col("raw") - norm).alias("score"))

    def assign(self, features: DataFrame) -> DataFrame:
        """Each field role's column per sheet: role and column are each other's best."""
        s = self.scores(features).where(F.col("role") != F.lit(OTHER))
        best = mutual_best(s, "role", "pos", "score", min_score=MIN_POSTERIOR)
        return best.select("run_id", "role", "pos", "score")


def standard_sheets(sheets: DataFrame, most_misses: int = 1) -> DataFrame:
    """Sheets whose columns at the standard positions look like their fields.

    Only fields whose standard position lies within the sheet's width count. A
    sheet is standard when the header-and-value matcher places all of them but
    ``most_misses`` there.
    """
    std = F.create_map(*[x for f, p in STANDARD_POSITIONS.items() for x in (F.lit(f), F.lit(p))])
    within = F.sum(F.col("pos").isin(*STANDARD_POSITIONS.values()).cast("int"))
    fitting = header_cells(sheets).groupBy("run_id").agg(within.alias("fitting"))
    agree = column_matches(sheets).where(F.element_at(std, F.col("field")) == F.col("pos")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("agree"))
    return agree.join(fitting, "run_id").where(F.col("agree") >= F.col("fitting") - most_misses).select("run_id")


def learned_roles(sheets: DataFrame, training_runs: DataFrame | None = None) -> DataFrame:
    """Field roles of the columns of every sheet whose layout moved.

    The model learns from standard-layout sheets (or ``training_runs``) and
    is applied to the other sheets. Output: run_id, field, pos, score and
    the field's standard position. Features, headers and training runs are small
    beside the sheets and used several times, so each is worked out once and written.
    """
    features = materialize(column_features(sheets), "features")
    headers = materialize(sheets.where(F.col("src_row") == F.lit(HEADER_ROW)), "headers")
    train = materialize(training_runs if training_runs is not None else standard_sheets(sheets), "training")
    labels = standard_roles(headers).join(train, "run_id", "left_semi")
    model = ColumnRoleModel.fit(features, labels)
    moved = header_cells(headers).select("run_id").distinct().join(train, "run_id", "left_anti")
    assigned = model.assign(features.join(moved, "run_id", "left_semi"))
    std = F.create_map(*[x for f, p in STANDARD_POSITIONS.items() for x in (F.lit(f), F.lit(p))])
    return assigned.select("run_id", F.col("role").alias("field"), "pos", "score",
                           F.element_at(std, F.col("role")).alias("standard_pos"))


def role_accuracy(assigned: DataFrame, truth: DataFrame) -> DataFrame:
    """Share of (run, field) pairs placed at the true position."""
    joined = truth.join(assigned.select("run_id", "field", F.col("pos").alias("found")), ["run_id", "field"], "left")
    return joined.agg(F.avg((F.col("found") == F.col("pos")).cast("double")).alias("accuracy"))
