"""Deliveries and the checks of the star model, on small rows."""

from datetime import date, datetime
from starmart.plans.quality import model_checks


def test_model_checks_find_each_kind_of_damage(spark):
    names = ("geo", "customer", "product", "seller", "date")
    model = {f"dim_{n}": spark.createDataFrame([(1, 1), (2, None)], f"{n}_key long, x long") for n in names}
    for n in ("customer", "seller"):
        model[f"dim_{n}"] = model[f"dim_{n}"].withColumnRenamed("x", "geo_key")
    facts = [(1, 1, 1, 1), (2, 2, 2, 2)]
    schema = "customer_key long, product_key long, seller_key long, date_key long"
    count = lambda m: {(c.table_name, c.check_name, c.column_names): c.violations.count() for c in model_checks(m)}
    model["fact_sales"] = spark.createDataFrame(facts, schema)
    sound = count(model)
    assert len(sound) == 20 and not any(sound.values())
    model["fact_sales"] = spark.createDataFrame([*facts, (None, 1, 7, 1)], schema)
    model["dim_product"] = model["dim_product"].unionAll(model["dim_product"].limit(1))
    assert {k: v for k, v in count(model).items() if v} == {
        ("fact_sales", "not_null", "customer_key"): 1, ("fact_sales", "referential", "seller_key"): 1, ("dim_product", "unique", "product_key"): 1,
    }
