import numpy as np
import pytest

from lumbung.llm.whitening import fit_whitening, whiten
from lumbung.llm.whitening_store import load_whitening, save_whitening

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("rows", [0, 40])
def test_save_load_round_trip_preserves_whitening(scattered, frame, out_dir, rows):
    vectors = np.random.default_rng(0).normal(7, size=(rows + 1, 5))
    fitted = fit_whitening(frame(SCHEMA, list(enumerate(vectors[1:].tolist()))), 3)
    save_whitening(scattered, fitted, out_dir)
    loaded = load_whitening(scattered, out_dir)

    np.testing.assert_equal(vars(loaded.moments), vars(fitted.moments))
    np.testing.assert_equal(
        (loaded.matrix, loaded.explained), (fitted.matrix, fitted.explained)
    )
    actual = whiten(frame(SCHEMA, [(9, vectors[0].tolist())]), loaded).collect()
    expected = [(vectors[0] - vectors[1:].mean(axis=0)) @ fitted.matrix] if rows else []
    np.testing.assert_allclose([row.whitened for row in actual], expected)
