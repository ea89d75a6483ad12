import numpy as np
import pytest

from starmart.llm.hash_tables import RUNS_SCHEMA, HashTable, TableReader
from tests.support import create_df

RNG = np.random.default_rng(0)
HASHES = np.concatenate(
    [RNG.integers(0, 2**64, 9_000, np.uint64), np.uint64([0, 2**64 - 1])]
)


@pytest.mark.parametrize(
    "shards, fan_out, shuffles", [(3, 256, 1), (7, 3, 2), (11, 3, 3)]
)
def test_summed_weights_round_trip_for_any_shuffle_count(
    spark, tmp_path, shards, fan_out, shuffles
):
    table = HashTable(tmp_path.as_uri(), shards, 3, fan_out)
    # Shard 1 stays empty, and only shard 0 has enough distinct rows to need two-byte codes.
    stored_indices = np.flatnonzero(table.shards_of(HASHES) != 1)[100:]
    weight_bounds = np.where(table.shards_of(HASHES) == 0, 1000, 2)
    expected, runs = np.zeros((len(HASHES), 3)), []
    for batch in (stored_indices, stored_indices[::2], stored_indices[:50].repeat(2)):
        weights = RNG.integers(0, weight_bounds[batch, None], (len(batch), 3)).astype(
            float
        )
        np.add.at(expected, batch, weights)
        runs += table.runs(HASHES[batch], weights)

    write_stats = table.write(create_df(spark, runs, RUNS_SCHEMA)).collect()
    assert sum(row.entries for row in write_stats) == len(stored_indices)
    assert (TableReader(table).rows(HASHES) == expected).all()
    assert len(table.spans) == shuffles and len(list(tmp_path.iterdir())) <= fan_out


@pytest.mark.parametrize("shards", [256, 257, 4_000, 70_000, 12_000_000])
def test_runs_per_batch_are_bounded_by_fan_out(shards):
    table = HashTable("", shards, 1)
    assert len(list(table.runs(HASHES, np.ones((len(HASHES), 1))))) <= table.fan_out
    splits = [
        divmod(span, next_span) for span, next_span in zip(table.spans, table.spans[1:])
    ]
    assert all(
        num_splits <= table.fan_out and not remainder
        for num_splits, remainder in splits
    )
