"""Physical plans: no Python evaluation, pruned scans and shuffle-free row-local jobs."""

from __future__ import annotations

import re

import pytest

from lexicell.operators import cells, movies, similar, words
from lexicell.plans import catalog, loading, text
from lexicell.sources import inputs
from tests.catalog_data import movies_df

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        text.word_count_space,
        text.tokenizer_diff,
        text.file_text_stats,
        text.words_by_length_top,
        catalog.filmography,
        catalog.person_credit_summary,
        catalog.co_star_pairs,
        loading.latest_cells,
        loading.bulk_load_movies,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "operator",
    [
        movies.self_directed_roles,
        movies.cast_size_per_movie,
        movies.project_cells,
        movies.movie_json,
        lambda m: cells.family_entries(m, ["actors", "directors"]),
    ],
)
def test_row_local_jobs_do_not_shuffle(spark, small_dir, operator):
    # Read without spreading, so only the operator's own plan is checked.
    assert "Exchange" not in _plan(operator(inputs.read_table(spark, small_dir, "movie")))


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(text.word_count_space(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(catalog.director_filmography(spark, small_dir))
    assert "ReadSchema: struct<m_properties:map<string,string>,directors:map<string,string>>" in plan


def test_top_k_per_length_limits_before_shuffle(spark, small_dir):
    plan = _plan(text.words_by_length_top(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_each_table_is_scanned_once(spark, small_dir):
    movie = inputs.read_table(spark, small_dir, "movie")
    person = inputs.read_table(spark, small_dir, "person")
    lines = inputs.read_table(spark, small_dir, "text_lines", ["line"])
    assert _plan(movies.actor_directors(movie)).count("Scan parquet") == 1
    assert _plan(movies.credits(movie)).count("Scan parquet") == 1
    assert _plan(movies.person_credit_summary(movie, person)).count("Scan parquet") == 2
    assert _plan(words.tokenizer_diff(lines)).count("Scan parquet") == 1


def test_more_lines_make_more_tasks_to_rank_words(spark, monkeypatch):
    monkeypatch.setattr(words, "RANKED_LINES", 10)
    for n in (200, 300):
        lines = spark.createDataFrame([(f"/{i % 7}", i, f"word{i}") for i in range(n)], "path string, offset long, line string")
        assert re.search(rf"hashpartitioning\(word#\d+, {n // 10}\)", _plan(words.characteristic_words(lines)))


def test_more_pairs_of_movies_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(similar, "TASK_PAIRS", 50)
    for n in (30, 40):
        made = movies_df(spark, [(f"{i}m", {}, {"A": "1"}, {}) for i in range(n)])
        tasks = -(-(n * (n - 1) + n * 11) // 50)
        assert re.search(rf"hashpartitioning\(row_key#\d+, {tasks}\)", _plan(similar.similar_movies(made)))
