"""Consistent hashing of rows to named shards, using a lookup table populated round-robin.

Based on Eisenbud et al., "Maglev: a fast and reliable software network load balancer". Slot counts
for shards of equal weight differ by at most one, and adding or removing a shard reassigns few
rows between the other shards.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from hashlib import blake2b
from itertools import cycle, islice
from math import isqrt
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from counthouse.llm.documents import join_by_key

TABLE_SLOTS = 65_537
# Cap the table size because it is broadcast. This still allows 100 slots each for 10,000 shards.
MAX_SLOTS = 1 << 20


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table that maps each slot to a shard."""

    owners: tuple[str, ...]

    @classmethod
    def fill(
        cls, shards: Mapping[str, int] | Iterable[str], slots: int = TABLE_SLOTS
    ) -> Self:
        """Populate the table round-robin, assigning each shard the next free slot in its preference order.

        `shards` is an iterable of names or a mapping of names to integer weights (slots per round).
        Input order does not matter. `slots` must be prime, and should stay the same when shards change.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        )
        if not 2 <= slots <= MAX_SLOTS or any(
            slots % factor == 0 for factor in range(2, isqrt(slots) + 1)
        ):
            raise ValueError(
                f"The number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
            )
        if not weights or min(weights.values()) < 1 or sum(weights.values()) > slots:
            raise ValueError(
                f"The weights must be positive and add up to between 1 and {slots}"
            )

        preferences = {name: _preference_order(name, slots) for name in weights}
        schedule = [name for name in sorted(weights) for _ in range(weights[name])]
        owners = [None] * slots
        for name in islice(cycle(schedule), slots):
            owners[next(slot for slot in preferences[name] if owners[slot] is None)] = (
                name
            )
        return cls(tuple(owners))

    @classmethod
    def numbered(cls, num_shards: int, slots: int = TABLE_SLOTS) -> Self:
        return cls.fill((f"shard-{index:05d}" for index in range(num_shards)), slots)

    def moved_share(self, other: Self) -> float:
        """Return the fraction of keys that another table of the same size assigns to a different shard."""
        num_reassigned = sum(
            before != after
            for before, after in zip(self.owners, other.owners, strict=True)
        )
        return num_reassigned / len(self.owners)


def assign_shards(
    df: DataFrame, table: ShardTable, key_column: str = "doc_id"
) -> DataFrame:
    """Add a `shard` column using one hash and one broadcast lookup, avoiding a shuffle.

    The key is hashed as a string, so widening its type does not change assignments. Rows with the
    same key share a shard, and null is treated as a regular key. Other columns pass through unread,
    and empty input produces empty output.
    """
    lookup = pa.table(
        {"key": pa.array(range(len(table.owners)), pa.int64()), "shard": table.owners}
    )
    slot = pmod(xxhash64(col(key_column).cast("string")), lit(len(table.owners)))
    return join_by_key(df, slot, broadcast(df.sparkSession.createDataFrame(lookup)))


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key_column: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across multiple tasks."""
    assign_shards(df, table, key_column).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _preference_order(name: str, slots: int) -> Iterator[int]:
    """Return a slot permutation seeded only by the name. Since `slots` is prime, any step visits every slot."""
    quotient, offset = divmod(
        int.from_bytes(blake2b(name.encode(), digest_size=16).digest()), slots
    )
    step = quotient % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
