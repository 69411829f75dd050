"""Assignment of topic partitions to a job."""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.runtime import collect_bounded


class UnknownEnvironment(LookupError):
    """Raised when no topics are assigned to the environment."""


@dataclass(frozen=True)
class Assignment:
    """The partition numbers to consume, by topic."""

    partitions: Mapping[str, tuple[int, ...]]

    @classmethod
    def of(cls, by_topic: Mapping[str, Iterable[int | None]]) -> "Assignment":
        """Build an assignment from per-topic partition lists, ignoring nulls and duplicates."""
        return cls(
            {
                topic: tuple(sorted(set(by_topic[topic]) - {None}))
                for topic in sorted(by_topic)
            }
        )

    @classmethod
    def from_table(cls, topic_assignments: DataFrame, environment: str) -> "Assignment":
        """Load an environment's assignment from a table of ``env_name, topic, partition_list``."""
        environment_df = topic_assignments.filter(F.col("env_name") == environment)
        rows = collect_bounded(environment_df, "assigned topics")
        if not rows:
            raise UnknownEnvironment(
                f"no topics are assigned to environment {environment!r}"
            )
        return cls.of({row.topic: row.partition_list for row in rows})

    @property
    def topics(self) -> list[str]:
        """The assigned topics, sorted by name."""
        return list(self.partitions)

    def pairs(self) -> list[tuple[str, int]]:
        """Return all assigned ``(topic, partition)`` pairs."""
        return [
            (topic, partition)
            for topic in self.topics
            for partition in self.partitions[topic]
        ]

    def only(self, *topics: str) -> "Assignment":
        """Return the assignment restricted to ``topics``."""
        return Assignment(
            {name: self.partitions[name] for name in self.topics if name in topics}
        )

    def beyond(self, *others: "Assignment") -> "Assignment":
        """Return the assigned partitions that are not in any of ``others``."""
        added = defaultdict(list)
        for topic, partition in set(self.pairs()).difference(
            *(other.pairs() for other in others)
        ):
            added[topic].append(partition)
        return Assignment.of(added)

    def as_json(self) -> str:
        """Serialize the assignment for the Kafka source's ``assign`` option."""
        return json.dumps(self.partitions)

    def covers(self) -> Column:
        """Build a predicate for assigned messages that can be pushed down to a Parquet scan."""
        topics_by_partitions = defaultdict(list)
        for topic, partitions in self.partitions.items():
            topics_by_partitions[partitions].append(topic)
        predicates = (
            F.col("topic").isin(topics) & F.col("partition_no").isin(list(partitions))
            for partitions, topics in topics_by_partitions.items()
        )
        return reduce(or_, predicates, F.lit(False))
