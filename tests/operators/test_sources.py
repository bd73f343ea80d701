"""Tests for parsers and loaders. All malformed lines, request bodies and files are synthetic."""

import datetime
import json
import math
import random
from dataclasses import replace

import numpy as np
import pytest

from sparkfit.sources.csv_files import (
    CsvLoader,
    read_csv,
    read_csv_verbatim,
    round_trip_csv,
    write_csv,
)
from sparkfit.sources.lines import (
    INTEGER_PATTERN,
    Field,
    parse_delimited,
    parse_numeric,
    read_delimited,
    read_numeric,
)
from sparkfit.sources.requests import explode_accepted_vectors, check_requests
from sparkfit.sources.synthetic import generate_linear_boundary_samples
from sparkfit.sources.weights import (
    InvalidCheckpointError,
    load_tensors,
    tensors_to_dataframe,
)
from tests.helpers import assert_rows_equal, collect_tuples


def test_csv_round_trip_preserves_special_characters(spark, table, folder):
    texts = [
        " pad ",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
    ]
    texts += ["# hash", "größe 试", "null", " ", "x" * 30_000, None]
    day = datetime.date(2024, 2, 29)
    df = table(
        "text string, id int, day date",
        [(text, i, day) for i, text in enumerate(texts)],
    )
    write_csv(df.coalesce(2), (folder / "export").path)
    inferred_df = read_csv(spark, (folder / "export").path)
    assert inferred_df.dtypes == df.dtypes
    assert_rows_equal(inferred_df, collect_tuples(df))


def test_csv_round_trip_with_explicit_schema_is_lossless(table, folder):
    rows = [("", np.inf), (None, -np.inf), (" ", np.nan), ("a", None), ("b", 0.1 + 0.2)]
    assert_rows_equal(
        round_trip_csv(table("word string, x double", rows), folder / "export"), rows, 0
    )


def test_loader_caches_and_invalidates_stale_or_incomplete_entries(spark, tmp_path):
    source_path = tmp_path / "calls.csv"
    source_path.write_text("small,wide,other,y\n-128,40000,a,yes\n127,,b,no\n5,6,c,\n")
    loader = CsvLoader(
        str(source_path), "y", ["small", "wide"], str(tmp_path / "cache")
    )
    first_load = loader.load(spark)
    second_load = loader.load(spark)
    assert (first_load.from_cache, second_load.from_cache) == (False, True)
    assert second_load.rows.dtypes == [
        ("small", "tinyint"),
        ("wide", "int"),
        ("y", "string"),
    ]
    assert second_load.null_counts == {"small": 0, "wide": 1, "y": 0}
    assert_rows_equal(
        second_load.rows,
        collect_tuples(replace(loader, cache_dir=None).load(spark).rows),
    )

    next((tmp_path / "cache").glob("*/_SUCCESS")).unlink()
    assert not loader.load(spark).from_cache
    assert not replace(loader, features=["small"]).load(spark).from_cache
    source_path.write_text("small,wide,other,y\n1,2,a,yes\n")
    assert_rows_equal(loader.load(spark).rows, [(1, 2, "yes")])
    source_path.write_text("small,wide,other,y\n1,2,a,\n")
    with pytest.raises(ValueError, match="empty"):
        loader.load(spark)


def test_read_csv_verbatim_preserves_numeric_codes_as_strings(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code,size,n,x\n007,1.50,3,0.5\n12,2.5,,NaN\n")
    df = read_csv_verbatim(spark, str(tmp_path))
    assert_rows_equal(df, [("007", "1.50", 3, 0.5), ("12", "2.5", None, math.nan)])


def test_loader_checks_rules_unless_validation_is_disabled(spark, tmp_path):
    (tmp_path / "ages.csv").write_text("age,y,unknown\n-1,yes,\n30,,\n")
    rules = {"grown_up": "age >= 18", "mortal": "age < 150"}
    loader = CsvLoader(str(tmp_path), "y", rules=rules, keep_unlabelled=True)
    with pytest.raises(ValueError, match="^grown_up fails for 1 of 2 rows$"):
        loader.load(spark)
    with pytest.raises(ValueError, match="no row"):
        replace(loader, target="unknown").load(spark)
    assert replace(loader, validate=False).load(spark).rows.count() == 2


def test_text_readers_parse_files_and_reject_malformed_lines(spark, tmp_path):
    (tmp_path / "people").write_bytes(b"1, a\rb\n\nNA, ?\n2\n")
    fields = [Field("n", "int", INTEGER_PATTERN), Field("s")]
    people = read_delimited(spark, str(tmp_path / "people"), fields, missing="NA")
    assert_rows_equal(people.rows, [(1, "a\rb"), (None, "?")])
    assert_rows_equal(people.rejected, [("2",)])
    (tmp_path / "points").write_bytes(b"# y x\n1\r2e0\r\n3")
    points = read_numeric(spark, str(tmp_path / "points"), ["y", "x"])
    assert points.rows.first().asDict() == {"y": 1, "x": 2}
    assert_rows_equal(points.rejected, [("3",)])


def test_parses_delimited_lines(table):
    fields = [
        Field("n", "int", INTEGER_PATTERN),
        Field("the name"),
        Field("kind", pattern="a|b"),
    ]
    malformed = [
        "1,x",
        "1,x,a,",
        "1 ,x,a",
        "-1,x,a",
        "1234567890,x,a",
        "١,x,a",
        "1,x,A",
        "1,x,a\n",
    ]
    cases = {
        "007,   Île x , b": ("complete", 7, "Île x ", "b"),
        "1, ??, a": ("complete", 1, "??", "a"),
        "1,\t,a": ("complete", 1, "\t", "a"),
        " ?, ? ,": ("incomplete", None, "? ", None),
        "1,  ,a": ("incomplete", 1, None, "a"),
        **dict.fromkeys(malformed, ("malformed", None, None, None)),
    }
    lines_df = table("raw_line string", [(line,) for line in [*cases, None, "", "  "]])
    assert_rows_equal(
        parse_delimited(lines_df, fields),
        [(line, *expected) for line, expected in cases.items()],
    )


def test_parses_numeric_lines(table):
    malformed = [
        "1",
        "1 2 3",
        "nan 1",
        "1,5 2",
        "1e999 1",
        "1d 2",
        "0x1p1 2",
        ". 1",
        "1 2\n",
    ]
    cases = {
        " +1.5e1\t-.5\r": (True, [15.0], -0.5),
        "3. 4E-1 # 5": (True, [3.0], 0.4),
        **dict.fromkeys(malformed, (False, None, None)),
    }
    lines_df = table(
        "raw_line string", [(line,) for line in [*cases, None, "", " \r", "# 1 2"]]
    )
    assert_rows_equal(
        parse_numeric(lines_df, 2),
        [(line, *expected) for line, expected in cases.items()],
    )


def test_request_statuses(table):
    single_bodies = {
        "ok": [
            '{"features": [1, -2.5e0], "batch": 7}',
            '\n{ "features" :\n[1.0, -2.5] } ',
        ],
        "bad_json": [
            None,
            "",
            "[1, 2]",
            "null",
            '{"features": [1, 2]',
            '{"features": [1, 2]} x',
        ],
        "missing_field": [
            "{}",
            '{"features": null}',
            '{"Features": [1, 2]}',
            '{"batch": [[1]]}',
        ],
        "bad_type": [
            f'{{"features": {v}}}' for v in ("3", '"[1, 2]"', "{}", "[[1, 2]]")
        ],
        "bad_size": ['{"features": []}', '{"features": [1, 2, 3]}'],
    }
    single_bodies["bad_json"] += [
        "{'features': [1, 2]}",
        '{"features": [NaN, 1]}',
        "{}, {}",
    ]
    single_bodies["bad_type"] += [
        f'{{"features": [1, {v}]}}' for v in ("null", "true", "1e999", '"2"')
    ]
    batch_bodies = {
        "ok": ['{"batch": [[1, -2.5], [3, 4]], "features": "?"}'],
        "missing_field": ['{"features": [1, 2]}'],
        "bad_type": ['{"batch": [1, 2]}', '{"batch": [[1], null]}', '{"batch": "no"}'],
        "bad_size": ['{"batch": []}', '{"batch": [[1, 2], []]}'],
    }
    cases = [("/Predict", None, "bad_route")] + [
        (route, body, status)
        for route, bodies_by_status in (
            ("/predict", single_bodies),
            ("/batch_predict", batch_bodies),
        )
        for status, bodies in bodies_by_status.items()
        for body in bodies
    ]
    schema = "request_id int, route string, body string"
    checked_df = check_requests(
        table(schema, [(0, *case[:2]) for case in cases]), width=2
    )
    assert_rows_equal(checked_df.select("route", "body", "status"), cases)
    vectors_df = explode_accepted_vectors(checked_df).select("position", "features")
    assert_rows_equal(vectors_df, [(0, [1, -2.5])] * 3 + [(1, [3, 4])])


def reference_status(body: str, key: str) -> str:
    try:
        document = json.loads(body, parse_int=float, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(document, dict):
        return "bad_json"
    if document.get(key) is None:
        return "missing_field"
    vectors = [document[key]] if key == "features" else document[key]
    if not isinstance(vectors, list) or not all(
        isinstance(vector, list) for vector in vectors
    ):
        return "bad_type"
    if not all(
        type(x) is float and math.isfinite(x) for vector in vectors for x in vector
    ):
        return "bad_type"
    return "ok" if {len(vector) for vector in vectors} == {2} else "bad_size"


def test_request_statuses_match_json_module_reference(table):
    rng = random.Random(1)
    keys = ["features", "batch", "tag", "seal", "broken", r"b\u0061tch"]
    values = ["[1, 2]", "[ [1,2] ,[3e0,-0.5] ]"] * 6
    values += [
        "[]",
        "[[]]",
        "null",
        "7",
        "true",
        '""',
        "NaN",
        "[01, 2]",
        "[1, 2,]",
        "[1e999, 1]",
    ]
    values += ['"[1, 2]"', '" [1, 2]"', r'"\u005b[1, 2]]"', r'"\"["']
    values += ['{"a": 1, "a": {"b": 1, "b": 2}}']
    values += ["9" * 1200, f"[0.{'3' * 1200}, 1]", f"[{'9' * 1200}, 1]"]
    suffixes = [""] * 12 + [
        " \n",
        ",1] junk",
        ", {}",
        "]}",
        ',{"seal":""}]}',
        "}",
        " x",
    ]
    cases = []
    for _ in range(3000):
        num_members = rng.randint(0, 5)
        members = (
            f'"{rng.choice(keys)}": {rng.choice(values)}' for _ in range(num_members)
        )
        body = f"{{{', '.join(members)}}}{rng.choice(suffixes)}"
        if rng.random() < 0.2:
            drop_index = rng.randrange(len(body))
            body = body[:drop_index] + body[drop_index + 1 :]
        route, key = rng.choice([("/predict", "features"), ("/batch_predict", "batch")])
        cases.append((route, body, reference_status(body, key)))
    requests_df = table("route string, body string", [case[:2] for case in cases])
    assert len({status for _, _, status in cases}) == 5
    assert_rows_equal(check_requests(requests_df, width=2).drop("vectors"), cases)


def test_validates_every_vector_in_large_batch(table):
    bodies = [
        f'{{"batch": [{"[1, 2], " * 20_000}{last_vector}]}}'
        for last_vector in ("[1, 2]", "[1]")
    ]
    requests_df = table(
        "route string, body string", [("/batch_predict", body) for body in bodies]
    )
    checked_df = check_requests(requests_df, width=2).selectExpr(
        "status", "size(vectors)"
    )
    assert_rows_equal(checked_df, [("ok", 20_001), ("bad_size", None)])


def test_generated_rows_do_not_depend_on_the_table_size(spark):
    prefix_df = generate_linear_boundary_samples(spark, 50, width=3).filter(
        "sample_no < 5"
    )
    assert_rows_equal(
        generate_linear_boundary_samples(spark, 5, width=3),
        collect_tuples(prefix_df),
        tolerance=0,
    )


def test_load_tensors_validates_checkpoint(spark):
    matrix = np.arange(6.0).reshape(2, 3)
    stored_df = tensors_to_dataframe(spark, "net", {"w": matrix})
    assert (load_tensors(stored_df, "net", {"w": (None, 3)})["w"] == matrix).all()
    for weights_df, model_name, shapes in [
        (stored_df, "other", {"w": (2, 3)}),
        (stored_df, "net", {"w": (3, 2)}),
        (stored_df, "net", {"w": (2, 3), "b": (2,)}),
        (
            tensors_to_dataframe(spark, "net", {"w": matrix * np.nan}),
            "net",
            {"w": (2, 3)},
        ),
    ]:
        with pytest.raises(InvalidCheckpointError):
            load_tensors(weights_df, model_name, shapes)
