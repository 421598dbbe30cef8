"""Which active care plans are likely to stay unsigned.

A logistic regression (Spark ML, trained distributed on the JVM) learns from
finished plans whether a plan ended without any signature, using features of
the plan itself and of its client's dossier; it then scores the active plans.
All features are built with joins and aggregations per plan.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import contains_flag
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"
FEATURES = (
    "sigRequired", "disc0", "disc1", "disc2", "disc3", "discOther", "discMissing",
    "logDuration", "openEnded", "logClientFiles", "agreementSigned", "logClientRelations",
)


def _before(plans: DataFrame, dated: DataFrame, day: str, *found: F.Column) -> DataFrame:
    """Per plan, aggregates over its client's records dated before the plan began."""
    begun = plans.select("careplanId", F.col(KEY).alias("__client"), "beginDate")
    earlier = (F.col("__client") == F.col(KEY)) & (F.to_date(day) < F.col("beginDate"))
    return begun.join(dated, earlier).groupBy(F.col("careplanId").alias("__plan")).agg(*found)


def plan_features(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """One row per care plan: ids, status, the label ``unsigned`` (no signature
    given) and the feature columns of ``FEATURES``.

    Of the client's dossier only what existed before the plan began counts: later
    records may follow from the signature that is to be predicted.
    """
    cp = src.table("careplans")
    disc = F.col("signatureMetadata.discussionType")
    plans = cp.select(
        F.col("objectId").alias("careplanId"), KEY, "employeeObjectId", "status", "beginDate", "endDate",
        (F.coalesce(F.size("signatureIds"), F.lit(0)) <= 0).cast("double").alias("unsigned"),
        F.coalesce(F.col("signatureMetadata.signatureRequired").cast("double"), F.lit(0.5)).alias("sigRequired"),
        *[F.coalesce((disc == i).cast("double"), F.lit(0.0)).alias(f"disc{i}") for i in range(4)],
        F.coalesce((disc.isNotNull() & ~disc.isin(0, 1, 2, 3)).cast("double"), F.lit(0.0)).alias("discOther"),
        disc.isNull().cast("double").alias("discMissing"),
        F.log1p(F.greatest(F.coalesce(F.datediff("endDate", "beginDate"), F.lit(0)), F.lit(0))).alias("logDuration"),
        F.col("endDate").isNull().cast("double").alias("openEnded"),
    )
    agreement = F.when(
        F.array_contains("tagIds", s.agreement_tag),
        F.struct("updatedAt", "objectId", contains_flag("filename", s.signed_marker).cast("double").alias("signed")),
    )
    files = _before(
        plans, src.table("client_files"), "updatedAt",
        F.count(F.lit(1)).alias("__files"), F.max(agreement)["signed"].alias("__signed"),
    )
    rels = _before(plans, src.table("employee_relations"), "createdAt", F.count(F.lit(1)).alias("__rels"))
    return (
        plans.join(files, F.col("careplanId") == F.col("__plan"), "left").drop("__plan")
        .join(rels, F.col("careplanId") == F.col("__plan"), "left")
        .withColumns(
            {
                "logClientFiles": F.log1p(F.coalesce("__files", F.lit(0))),
                "logClientRelations": F.log1p(F.coalesce("__rels", F.lit(0))),
                "agreementSigned": F.coalesce("__signed", F.lit(0.5)),
            }
        )
        .select("careplanId", KEY, "status", "endDate", "unsigned", *FEATURES)
    )


def fit_unsigned_model(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the logistic regression on rows with ``unsigned`` and ``FEATURES``."""
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="__features"),
            LogisticRegression(featuresCol="__features", labelCol="unsigned", regParam=reg, maxIter=50),
        ]
    )
    return pipe.fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """careplanId, clientObjectId, probabilityUnsigned, predictedUnsigned."""
    return model.transform(rows).select(
        "careplanId", KEY,
        vector_to_array("probability")[1].alias("probabilityUnsigned"),
        (F.col("prediction") == 1.0).alias("predictedUnsigned"),
    )


def careplan_signature_model(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Scores for the active plans valid on the reference date, from a model
    trained on old (finished) plans."""
    feats = plan_features(src, s)
    model = fit_unsigned_model(feats.filter(F.col("status") == 2))
    active = feats.filter((F.col("status") == s.careplan_active_status) & (F.col("endDate") >= s.as_of_col()))
    return score(model, active)
