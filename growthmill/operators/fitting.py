"""Maximum-likelihood fits of the BG/BB model.

The cluster first reduces customers to pattern counts, whose number is bounded by the periods.
The segments and starting points are then searched in parallel, each within a task.
"""

from collections.abc import Sequence
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthmill.functions.bgbb import PARAMETER_NAMES, PATTERN_COLUMNS, Params
from growthmill.operators import likelihood_search as search
from growthmill.operators.scoring import PARAMETER_SCHEMA
from growthmill.runtime import register_module_by_value

INITIAL_PARAMS = Params(1, 1, 1, 1)

_FIT_SCHEMA = f"""
    n_customers bigint, start_objective double, {PARAMETER_SCHEMA}, errors array<double>,
    neg_log_likelihood double, converged boolean, at_bound boolean"""
_BOUNDS = [search.LOWER_BOUND, search.UPPER_BOUND]

register_module_by_value(search.__name__)


def fit_bgbb(
    patterns: DataFrame,
    by: Sequence[str] = (),
    starts: Sequence[Params] = (INITIAL_PARAMS,),
    min_customers: int = 1,
) -> DataFrame:
    """Fit a model to each segment ``by`` of the pattern counts, from each start.

    There is a row per segment and ``start_no``, with the parameters, their standard ``errors`` and
    the objective before and after. A segment with too few customers only gets its count.
    """
    keys = [*by, "start_no"]
    points = [np.clip(astuple(start), *_BOUNDS) for start in starts]
    searches = patterns.select(*by, *PATTERN_COLUMNS, "n_customers").withColumn(
        "start_no", explode(lit(list(range(1, len(starts) + 1))))
    )
    schema = StructType(
        [*searches.select(keys).schema, *StructType.fromDDL(_FIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit(counts: pa.Table) -> pa.Table:
        objective = search.Objective(
            *(counts[c].to_numpy() for c in (*PATTERN_COLUMNS, "n_customers"))
        )
        row = {key: counts[key][0].as_py() for key in keys}
        row["n_customers"] = objective.counts.sum()
        if row["n_customers"] >= min_customers:
            start = points[row["start_no"] - 1]
            params, converged = search.minimise(objective, start)
            row.update(
                zip(PARAMETER_NAMES, params),
                start_objective=objective(start),
                errors=search.standard_errors(objective, params),
                neg_log_likelihood=objective(params),
                converged=converged,
                at_bound=np.isin(params, _BOUNDS).any(),
            )
        return pa.Table.from_pylist([row], arrow_schema)

    if by or len(starts) > 1:
        # The tables are tiny, so adaptive execution would queue all the searches in one task.
        cores = patterns.sparkSession.sparkContext.defaultParallelism
        searches = searches.repartition(cores, *keys)
    return searches.groupBy(keys).applyInArrow(fit, schema)


def parameter_errors(fits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lay fits out with one row per parameter, giving its estimate and standard error."""
    parameters = [
        struct(
            lit(name).alias("parameter"),
            col(name).alias("estimate"),
            col("errors")[place].alias("se"),
        )
        for place, name in enumerate(PARAMETER_NAMES)
    ]
    return fits.select(
        *by,
        inline(array(*parameters)),
        "neg_log_likelihood",
        "n_customers",
        "converged",
    ).withColumn("at_bound", col("estimate").isin(_BOUNDS))


def mark_best_start(fits: DataFrame) -> DataFrame:
    """Add ``is_best`` to the fits of one segment. Of equally good starts, the first is best."""
    best = fits.agg(
        min_by("start_no", struct("neg_log_likelihood", "start_no"))
    ).scalar()
    return fits.withColumn("is_best", col("start_no") == best)
