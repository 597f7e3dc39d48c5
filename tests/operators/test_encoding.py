import pytest
from pyspark.errors import PySparkException

from holdfast.operators.encoding import TopCategoryEncoding, LabelEncoding
from holdfast.operators.scaling import Scaler
from tests.support import assert_same_rows


def table(session, values):
    return session.createDataFrame(list(enumerate(values)), "id int, x string")


def test_label_encoding_uses_code_point_order_after_save_and_load(spark, tmp_path):
    LabelEncoding.fit(table(spark, ["m", "M ", None, "M", "é", "m"]), ["x"]).save(
        str(tmp_path)
    )
    encoding = LabelEncoding.load(spark, str(tmp_path))
    new_df = table(spark, ["M", "M ", "m", None, "é", "new"])
    assert_same_rows(
        encoding.transform(new_df, ["id"], unseen=-1).select("id", "x_code"),
        enumerate([0, 1, 2, 3, 4, -1]),
    )
    with pytest.raises(PySparkException, match="never seen: new"):
        encoding.transform(new_df, ["id"]).collect()


def test_high_cardinality_column_is_joined_instead_of_inlined(strained):
    df = strained.range(3000).selectExpr(
        "id", "format_string('%05d', greatest(id, 999)) AS x", "'one' AS y"
    )
    encoding = LabelEncoding.fit(df, ["x", "y"])
    assert list(encoding.codes.inline) == ["y"]
    encoded_df = encoding.transform(df, ["id"]).select("id", "x_code", "y_code")
    assert_same_rows(encoded_df, [(i, max(i - 999, 0), 0) for i in range(3000)])


def test_high_cardinality_column_groups_rare_and_unseen_values_as_other(
    spark, tmp_path
):
    TopCategoryEncoding.fit(
        table(spark, ["c", "c", "b", "a", None, None, None]), ["x"], keep=2
    ).save(str(tmp_path))
    encoded_df = TopCategoryEncoding.load(spark, str(tmp_path)).transform(
        table(spark, ["c", "a", "b", None, "new"]), ["id"]
    )
    assert_same_rows(
        encoded_df.select("x", "x_frequency", "x_grouped", "x_code"),
        [
            ("c", 2, "c", 2),
            ("a", 1, "a", 1),
            ("b", 1, "Other", 0),
            (None, None, "Other", 0),
            ("new", None, "Other", 0),
        ],
    )


def test_low_cardinality_column_raises_on_unseen_value(spark):
    encoding = TopCategoryEncoding.fit(table(spark, ["z", "a", None]), ["x"], keep=2)
    assert (encoding.kept, encoding.labels) == ({}, {"x": ["a", "nan", "z"]})
    with pytest.raises(PySparkException, match="never seen: new"):
        encoding.transform(table(spark, ["new"]), ["id"]).collect()


def test_scaler_handles_constant_and_all_null_columns(spark, tmp_path):
    rows = [(-3, 0.1, None), (1, 0.1, None), (None, None, None)]
    df = spark.createDataFrame(rows, "a int, flat double, empty double")
    Scaler.standard(df, df.columns).save(spark, f"{tmp_path}/scales.json")
    standard_scaler = Scaler.load(spark, f"{tmp_path}/scales.json")
    null_row = (None, None, None)
    assert_same_rows(
        standard_scaler.transform(df).drop(*df.columns),
        [(-1.0, 0.0, None), (1.0, 0.0, None), null_row],
    )
    min_max_df = Scaler.min_max(df, df.columns).transform(df).drop(*df.columns)
    assert_same_rows(min_max_df, [(0.0, None, None), (1.0, None, None), null_row])


def test_scaler_fit_on_wide_table_uses_whole_stage_codegen(spark, monkeypatch, capsys):
    wide_df = spark.range(1, 6).selectExpr(
        *[f"id * {i} AS c{i}" for i in range(1, 111)]
    )
    original_first = type(wide_df).first
    monkeypatch.setattr(
        type(wide_df),
        "first",
        lambda df: df.collect() and df.explain() or original_first(df),
    )
    scaler = Scaler.min_max(wide_df, wide_df.columns)
    assert list(scaler.offsets.items()) == [(f"c{i}", i) for i in range(1, 111)]
    assert scaler.spreads == {
        name: 4 * offset for name, offset in scaler.offsets.items()
    }
    assert "*(1) HashAggregate" in capsys.readouterr().out
