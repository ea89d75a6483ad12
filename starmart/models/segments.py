"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, log1p

from starmart.operators.frames import constant_frame
from starmart.plans.mart import Mart
from starmart.plans.rules import AS_OF
from starmart.reports.customers import rfm_measures
from starmart.runtime.scratch import materialize
from starmart.sources.tables import Table, schema_of
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
MEASURES = ("recency_days", "frequency", "monetary")

# Each measure is scaled as (ln(1 + value) - mean) / deviation, or 0 if the deviation is 0.
SEGMENT_MODEL = Table(
    "models",
    "customer_segments",
    schema_of(
        segment="int",
        measure="string",
        centre="double",
        mean="double",
        deviation="double",
    ),
)


def customer_segments(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseOrLocation = None,
    as_of: date = AS_OF,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each buyer a ``segment`` using k-means on standardised, log-transformed RFM measures.

    Overwrites ``models.customer_segments`` with the scaling parameters and cluster centres.
    """
    warehouse = Warehouse.at(spark, warehouse)
    customers = materialize(
        rfm_measures(Mart(spark, source).purchases("sales_amount"), as_of)
    )
    scaling_stats = customers.selectExpr(
        *(f"struct(avg(log1p({name})), stddev_pop(log1p({name})))" for name in MEASURES)
    ).first()
    if scaling_stats[0][0] is None:
        warehouse.create(SEGMENT_MODEL)
        return customers.withColumn("segment", lit(0))

    scaled_columns = {
        f"scaled_{name}": (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, scaling_stats)
    }
    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    features_df = assembler.transform(customers.withColumns(scaled_columns))
    k_means = KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01)
    model = k_means.setPredictionCol("segment").fit(features_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "the segments' centres still moved after %d iterations", MAX_ITERATIONS
        )

    model_rows = [
        (segment, name, float(coordinate), *stats)
        for segment, centre in enumerate(model.clusterCenters())
        for name, coordinate, stats in zip(MEASURES, centre, scaling_stats)
    ]
    warehouse.replace(
        SEGMENT_MODEL,
        constant_frame(spark, model_rows, SEGMENT_MODEL.schema.simpleString()),
    )
    return model.transform(features_df).select(*customers.columns, "segment")
