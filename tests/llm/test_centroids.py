"""Integer k-means against a plain version (all vectors are made up)."""

import hashlib
import random

import numpy as np
import pytest

from tickweave.llm import centroids

SIZE = 8


def plain_clusters(rows, clusters, rounds, seed):
    """Expected ``{vec_id: (cluster, distance)}`` and centroids, by measuring every centroid."""
    points = {vec_id: [int(np.floor(256 * x)) for x in vector] for vec_id, vector in rows}
    first = sorted(points, key=lambda vec_id: hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest())[:clusters]
    middle = [points[vec_id] for vec_id in first]
    for last in range(rounds + 1):
        near = {vec_id: min((sum((a - b) ** 2 for a, b in zip(point, centre)), k) for k, centre in enumerate(middle))
                for vec_id, point in points.items()}
        if last == rounds:
            return {vec_id: (k, distance) for vec_id, (distance, k) in near.items()}, middle
        for k in range(len(middle)):
            members = [points[vec_id] for vec_id, (_, nearest) in near.items() if nearest == k]
            if members:
                middle[k] = [sum(column) // len(members) for column in zip(*members)]


@pytest.mark.parametrize("scale", [1, 20_000])
def test_clusters_equal_a_plain_search(spark, scale):
    chance = random.Random(4)
    corners = [[chance.uniform(-1, 1) for _ in range(SIZE)] for _ in range(6)]
    rows = [(k, [float(np.float32(scale * (x + chance.gauss(0, 0.2)))) for x in chance.choice(corners)])
            for k in range(400)]
    rows += [(400 + k, rows[0][1]) for k in range(60)] + [(460, [0.0] * SIZE), (461, [-0.001] * SIZE)]
    odd = [(900, None), (901, []), (902, [1.0] * (SIZE - 1)), (903, [None] * SIZE), (904, [float("nan")] * SIZE),
           (905, [float("-inf")] + [0.0] * (SIZE - 1))]
    vectors = spark.createDataFrame([(*row, 7) for row in rows + odd], "vec_id long, embedding array<float>, cluster int")
    found, middle = centroids.cluster(vectors.repartition(4), 12, 3, seed=2, size=SIZE)
    expected, expected_middle = plain_clusters(rows, 12, 3, 2)
    assert {row.vec_id: (row.cluster, row.distance) for row in found.collect()} == expected
    assert middle.tolist() == expected_middle


def test_few_vectors_no_vectors_and_too_large_ones(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert centroids.cluster(table([]), 4, 2, seed=2, size=2)[0].count() == 0
    found, middle = centroids.cluster(table([(1, [0.0, 1.0]), (None, [0.0, 1.1])]), 4, 2, seed=2, size=2)
    assert len(middle) == 1 and sorted(row.distance for row in found.collect()) == [144, 169]
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(table([(1, [1e300, 1.0])]), 4, 2, seed=2, size=2)
