"""Predict categories for uncategorised sales, which are otherwise taxed at the default rate."""

from pyspark.sql import DataFrame

from balcao.functions.money import to_cents
from balcao.learning.classifier import knn_predict
from balcao.learning.examples import assemble_features, feature_vector
from balcao.operators.enrichment import lookup_rate
from balcao.rules import STANDARD_RATES, Rates
from balcao.schema import UNIT_AMOUNTS


def predict_missing_categories(
    sales_df: DataFrame, k: int = 3, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Predict a category and its tax rate for each uncategorised dashboard sale, using k-NN on unit price and cost.

    Amounts are compared in whole cents so that equal distances tie exactly. A sale missing either amount is returned
    with a null prediction.
    """
    cents_df = sales_df.withColumns({name: to_cents(name) for name in UNIT_AMOUNTS})
    train_df = assemble_features(
        cents_df.where("categoria != ''"), "row_id", UNIT_AMOUNTS, "categoria"
    )
    query_df = cents_df.where("coalesce(categoria, '') = ''").withColumn(
        "features", feature_vector(UNIT_AMOUNTS)
    )
    pred_df = knn_predict(train_df, query_df.selectExpr("row_id AS id", "features"), k)
    return pred_df.withColumn(
        "rate", lookup_rate("prediction", rates.tax_by_category, rates.default_tax)
    ).selectExpr(
        "id AS row_id",
        "prediction AS predicted_category",
        "votes",
        "if(prediction IS NULL, NULL, rate) AS tax_rate",
    )
