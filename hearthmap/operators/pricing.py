"""High-level entry point for valuing properties in a single call."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmap.functions.tags import TagSets
from hearthmap.operators.evaluation import CrossValidation
from hearthmap.operators.features import FeatureSpec
from hearthmap.operators.market import STANDARD_FEATURES, Market
from hearthmap.operators.neighbourhoods import Growth
from hearthmap.operators.trends import Baseline
from hearthmap.operators.valuation import Valuer


def value_properties(
    requests: DataFrame,
    sales: DataFrame,
    gazetteer: DataFrame,
    pois: DataFrame,
    tag_sets: TagSets,
    features: Sequence[FeatureSpec] = STANDARD_FEATURES,
    baseline: Baseline | None = None,
    *,
    result: str = "predictions",
    growth: Growth = Growth(),
    confidence: float = 0.95,
) -> DataFrame:
    """Fit a local price model for each request, and return either the ``predictions`` or the ``fold_errors``.

    An invalid request does not fail the batch: it is reported through ``status`` in the predictions and has no fold
    errors. To get several results from the same models, or to value further batches, reuse a ``Valuer`` instead.
    """
    if result not in ("predictions", "fold_errors"):
        raise ValueError(
            f"result must be 'predictions' or 'fold_errors', not {result!r}"
        )
    market = Market(sales, gazetteer, pois, tag_sets, features, baseline)
    local_models = Valuer(
        market, growth, confidence, keep_sales=result == "fold_errors"
    ).models_for(requests)
    return (
        local_models.predictions()
        if result == "predictions"
        else CrossValidation(local_models).fold_errors()
    )
