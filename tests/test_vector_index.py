"""The stored vector index against exact search.  All vectors are made up for the tests."""

import numpy as np

from tierlake.operators.vector_index import build_index, search_index

STORED = "id string, city string, vector array<float>"
ASKED = "question_id long, city string, vector array<float>"


def made_up(count, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16))
    return (centres[rng.integers(0, 12, count)] + 0.4 * rng.normal(size=(count, 16))).astype(np.float32)


def exact(stored, asked, k):
    rows, (question, city, vector) = [], asked
    for name, place, other in stored:
        if city is None or place == city:
            a, b = np.array(vector, float), np.array(other, float)
            rows.append((-round(float(a @ b / np.sqrt((a @ a) * (b @ b))), 6), name))
    return [(question, i + 1, name) for i, (_, name) in enumerate(sorted(rows)[:k])]


def test_search_equals_exact_search_where_all_cells_are_read(spark, tmp_path):
    stored = [(f"v{i}", f"c{i % 7}" if i % 5 else None, v.tolist()) for i, v in enumerate(made_up(1500, 1))]
    asked = [(i, f"c{i % 8}" if i % 2 else None, v.tolist()) for i, v in enumerate(made_up(40, 2))]
    folder = str(tmp_path / "index")
    build_index(spark.createDataFrame(stored, STORED), folder, cells=9)
    questions = spark.createDataFrame(asked, ASKED)
    want = {row for question in asked for row in exact(stored, question, 5)}
    found = lambda **how: {tuple(r)[:3] for r in search_index(spark, folder, questions, 5, filters=("city",), **how).collect()}
    whole = found(probed=1.0, block=100)
    assert len(whole) == len(want) and len(whole & want) >= 0.99 * len(want)
    assert len(found(probed=0.4) & want) >= 0.9 * len(want)


def test_an_empty_index_answers_nothing(spark, tmp_path):
    folder = str(tmp_path / "index")
    build_index(spark.createDataFrame([], STORED), folder)
    assert search_index(spark, folder, spark.createDataFrame([], ASKED), filters=("city",)).count() == 0
