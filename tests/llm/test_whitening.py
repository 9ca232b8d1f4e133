import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.llm import queries
from riskloom.llm.cholesky_qr import compute_r_factor, solve_triangular
from riskloom.llm.whitening import MAX_DIMENSIONS, fit_whitening
from tests.llm.corpus import with_colliding_columns
from tests.support import collect_by_key, make_df, read_table, rows_of


def make_vectors_df(spark, vectors):
    return make_df(spark, "vec_id long, vector array<double>", *enumerate(vectors))


def collect_whitened_vectors(model, vectors_df):
    whitened_df = vectors_df.withColumn("whitened", model.whitened(col("vector")))
    return collect_by_key(whitened_df, "vec_id", "whitened")


def make_vectors_with_stddevs(stddevs, num_rows):
    """Return zero-mean vectors with the given standard deviations along randomly rotated axes."""
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(num_rows, len(stddevs)))
    basis, _ = np.linalg.qr(noise - noise.mean(axis=0))
    rotation, _ = np.linalg.qr(rng.normal(size=(len(stddevs),) * 2))
    return basis * stddevs * num_rows**0.5 @ rotation


def run_whitening_query(spark, data_dir, embeddings):
    df = make_df(spark, "vec_id long, embedding array<float>", *enumerate(embeddings))
    df.write.parquet(f"{data_dir}/embeddings.parquet")
    return rows_of(
        queries.whitened_embeddings(spark, str(data_dir)).orderBy("vec_id", "component")
    )


@pytest.mark.parametrize("order", [1, 2, 7])
def test_solve_triangular_recovers_solution(order):
    rng = np.random.default_rng(order)
    upper = np.triu(rng.uniform(1, 2, (order, order)))
    solution = rng.normal(size=(5, order))
    rows = solution @ upper
    solve_triangular(rows, upper)
    assert rows == pytest.approx(solution)


def test_r_factor_matches_householder_qr(spark):
    rows = make_vectors_with_stddevs(np.logspace(0, -5, 6), 300)
    expected = np.linalg.qr(rows, mode="r")
    actual = compute_r_factor(
        make_vectors_df(spark, rows.tolist()).repartition(5), np.zeros(6)
    )
    assert actual == pytest.approx(
        expected * np.sign(expected.diagonal())[:, None], rel=1e-8
    )


def test_whitens_ill_conditioned_data(spark):
    stddevs = np.logspace(0, -10, 8)
    rows = make_vectors_with_stddevs(stddevs, 400)
    min_covariance_eigenvalue = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[0]
    assert abs(min_covariance_eigenvalue / stddevs[-1] ** 2 - 1) > 1

    vectors_df = make_vectors_df(spark, rows.tolist())
    model = fit_whitening(vectors_df, col("vector"))
    whitened = np.array(list(collect_whitened_vectors(model, vectors_df).values()))
    assert model.variances == pytest.approx(stddevs**2, rel=1e-5, abs=0)
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(8), abs=1e-5)
    assert model.identity_error() < 1e-5


def test_handles_ragged_duplicate_and_invalid_vectors(spark, cluster_plans):
    nan, infinity = float("nan"), float("inf")
    valid = [
        [3.0, 0.0, 0.0],
        [3.0],
        [3.0, -0.0],
        [-3.0],
        [-3.0],
        [0.0, 1.0],
        [0.0, -1.0],
    ]
    invalid = [None, [1.0, None], [nan, 1.0], [1.0, 1.0, 1.0, -infinity]]
    vectors_df = with_colliding_columns(make_vectors_df(spark, valid + invalid))
    model = fit_whitening(vectors_df, col("vector"))
    assert model.count == 4 and model.variances == pytest.approx([4.5, 0.5, 0])

    actual = collect_whitened_vectors(model, vectors_df)
    expected = (
        np.array([[1, 0, 0]] * 3 + [[-1, 0, 0]] * 2 + [[0, 1, 0], [0, -1, 0]]) * 2**0.5
    )
    assert np.array([actual[vec_id] for vec_id in range(7)]) == pytest.approx(expected)
    assert [actual[vec_id] for vec_id in range(7, 11)] == [None] * 4


def test_handles_rank_deficiency_and_tied_variances(spark):
    vectors = [[x, y, x + y, 7.0, x - y] for x in (0.0, 1.0) for y in (0.0, 1.0)]
    model = fit_whitening(make_vectors_df(spark, vectors), col("vector"))
    assert model.explained == pytest.approx([0.5, 0.5, 0, 0, 0], abs=0, rel=1e-12)
    assert model.identity_error() < 1e-12


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="the limit is"):
        fit_whitening(
            make_vectors_df(spark, [[0.0] * (MAX_DIMENSIONS + 1)]), col("vector")
        )


def test_handles_single_distinct_embedding_and_empty_input(spark, tmp_path):
    rows = run_whitening_query(spark, tmp_path / "one", [[0.5], [0.501], None])
    assert [tuple(row.values()) for row in rows] == [
        (i, 1, 1, 0, 0, 0, 0) for i in (0, 1)
    ]
    assert run_whitening_query(spark, tmp_path / "none", []) == []


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    rows = run_whitening_query(spark, tmp_path, [[-1e9], [0.0], [1e9]])
    assert [row["deviation"] for row in rows] == [None, 0, None]


def test_whitens_values_near_float32_max(spark, tmp_path):
    rows = run_whitening_query(spark, tmp_path, [[-3e38], [0.0], [3e38]])
    assert [row["whitened"] for row in rows] == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )
    assert rows[0]["identity_error"] < 1e-12


def test_sample_embeddings_match_eigendecomposition(spark, sample_dir):
    rows = sorted(read_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    x = np.floor(256 * np.array([row["embedding"] for row in rows])).astype(np.int64)
    x_fit = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(x_fit.T, bias=True))
    expected = (x - x_fit.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])

    result = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(x_fit)
    ).all()
    assert (
        actual["deviation"].T == ((len(x_fit) * x - x_fit.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert actual["whitened"] * signs == pytest.approx(expected, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
