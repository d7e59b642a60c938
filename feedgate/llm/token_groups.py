"""Token-group matrix: an index for finding all pairs of sets that meet a Jaccard similarity threshold.

Similar sets are packed into groups of bounded size, and each group stores the union of its members' tokens. These
unions form a sparse matrix, an inverted index from each token to the groups containing it. A query's overlap with
the union is an upper bound on its overlap with any member, so groups with too little overlap are pruned.

A qualifying group lacks at most k of the query's tokens, so it contains one of any k + 1. Each query therefore looks
up only its rarest tokens, its *probes* (prefix filtering), and a passage shared by many sets produces no candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from feedgate.llm.shingles import TokenSets, JaccardThreshold
from feedgate.llm.sieve import BloomFilter
from feedgate.operators.components import connected_components
from feedgate.operators.skew import (
    PartialAggregate,
    left_join_salted,
    with_group_aggregates,
)
from feedgate.storage import materialize

MAX_GROUP_MEMBERS = 512
# Maximum number of tokens per group, unless a single set exceeds it.
MAX_GROUP_TOKENS = 1 << 17
# Queries against a group are split into batches of about this many tokens, and the group is replicated to each.
PROBE_BATCH_TOKENS = 1 << 18
# A token's posting list (its matrix row) is read in stripes of about this many groups.
GROUPS_PER_STRIPE = 256
# A serialized group takes up to 1.5 MB, so a task reads and writes only this many at a time.
GROUP_BATCH_SIZE = 16

# The query index, the indices of the matching members, and the intersection size with each of them.
Match = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TokenGroup:
    """The token sets of ``nodes``, dictionary-encoded: ``members`` holds indices into the sorted ``union``."""

    nodes: pa.Array
    union: np.ndarray
    members: TokenSets

    @classmethod
    def of(cls, nodes: pa.Array, token_sets: list[np.ndarray]) -> TokenGroup:
        union, indices = np.unique(np.concatenate(token_sets), return_inverse=True)
        return cls(
            nodes,
            union,
            TokenSets(indices.astype(np.int32), np.array(list(map(len, token_sets)))),
        )

    @classmethod
    def in_row(cls, rows: pa.RecordBatch | pa.Table, row_idx: int) -> TokenGroup:
        nodes, *numeric_arrays = (
            rows[name][row_idx].values for name in ("nodes", "union", "places", "sizes")
        )
        union, indices, sizes = (values.to_numpy() for values in numeric_arrays)
        return cls(nodes, union, TokenSets(indices, sizes))

    def as_row(self) -> pa.RecordBatch:
        arrays = {
            "nodes": self.nodes,
            "union": self.union,
            "places": self.members.tokens,
            "sizes": self.members.sizes,
        }
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            }
        )

    def own_sets(self) -> TokenSets:
        """Decode the members' token sets for use as queries."""
        return TokenSets(self.union[self.members.tokens], self.members.sizes)

    def matches(
        self, queries: TokenSets, threshold: JaccardThreshold
    ) -> Iterator[Match]:
        """Yield each query's matching members, skipping queries whose overlap with the union is too small."""
        member_idx = self.members.owners()
        sizes = self.members.sizes
        bitmaps = np.zeros((len(self.union), -(-len(sizes) // 8)), np.uint8)
        np.bitwise_or.at(
            bitmaps,
            (self.members.tokens, member_idx >> 3),
            (128 >> (member_idx & 7)).astype(np.uint8),
        )
        for query_idx, tokens in enumerate(queries.each()):
            indices = np.searchsorted(self.union, tokens).clip(max=len(self.union) - 1)
            overlap = indices[self.union[indices] == tokens]
            if threshold.is_met(len(overlap), len(tokens)):
                shared_counts = np.unpackbits(
                    bitmaps[overlap], axis=1, count=len(sizes)
                ).sum(axis=0, dtype=np.int64)
                matched = np.flatnonzero(
                    threshold.is_met(shared_counts, sizes + len(tokens) - shared_counts)
                )
                yield query_idx, matched, shared_counts[matched]

    def probes(
        self, group_counts: np.ndarray, threshold: JaccardThreshold
    ) -> pa.RecordBatch:
        """Return each member's probes that also occur in other groups, given the group count of each union token."""
        indices = self.members.tokens
        sizes = self.members.sizes
        by_rarity = TokenSets(
            indices[np.lexsort((group_counts[indices], self.members.owners()))], sizes
        )
        prefixes = by_rarity.heads(threshold.misses(sizes) + 1)
        probes = pa.record_batch(
            {
                "node": self.nodes.take(prefixes.owners()),
                "token": self.union[prefixes.tokens],
            }
        )
        return probes.filter(group_counts[prefixes.tokens] > 1)


EdgeEmitter = Callable[
    [TokenGroup, pa.Array, TokenSets, Iterable[Match]], Iterator[pa.RecordBatch]
]


def _emit_all_edges(
    group: TokenGroup, nodes: pa.Array, queries: TokenSets, matches: Iterable[Match]
) -> Iterator[pa.RecordBatch]:
    for query_idx, matched, shared_counts in matches:
        endpoints = {
            "one": nodes.take(np.full(len(matched), query_idx)),
            "other": group.nodes.take(matched),
        }
        union_sizes = (
            group.members.sizes[matched] + queries.sizes[query_idx] - shared_counts
        )
        yield pa.record_batch(endpoints | {"similarity": shared_counts / union_sizes})


def _emit_spanning_edges(
    group: TokenGroup, nodes: pa.Array, _: TokenSets, matches: Iterable[Match]
) -> Iterator[pa.RecordBatch]:
    """Emit a spanning forest of the matches, which has fewer edges than there are queries and members."""
    member_roots = np.arange(len(group.nodes))
    edges = []
    for query_idx, matched, _ in matches:
        roots = np.unique(member_roots[matched])
        edges += [(query_idx, dst) for dst in roots.tolist()]
        if len(roots) > 1:
            member_roots[np.isin(member_roots, roots)] = roots[0]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"one": nodes.take(src), "other": group.nodes.take(dst)})


def _pack_groups(
    most_members: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive token sets into groups of bounded size."""
    nodes, token_sets, num_tokens = [], [], 0
    for batch in batches:
        for node, tokens in zip(
            batch["node"], TokenSets.from_arrow(batch["tokens"]).each()
        ):
            if (
                len(token_sets) == most_members
                or token_sets
                and num_tokens + len(tokens) > MAX_GROUP_TOKENS
            ):
                yield TokenGroup.of(pa.array(nodes), token_sets).as_row()
                nodes, token_sets, num_tokens = [], [], 0
            nodes.append(node)
            token_sets.append(tokens)
            num_tokens += len(tokens)
    if token_sets:
        yield TokenGroup.of(pa.array(nodes), token_sets).as_row()


def _pack_probes_by_target(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack one source group's queries by target group. Any group may be a target, so the output is streamed."""
    queries = pa.Table.from_batches(batches)
    nodes = queries["node"].combine_chunks()
    token_sets = TokenSets.from_arrow(queries["tokens"]).each()
    query_targets = TokenSets.from_arrow(queries["hosts"])
    targets, sizes = np.unique(query_targets.tokens, return_counts=True)
    for target, idx in zip(
        targets,
        TokenSets(
            query_targets.owners()[np.argsort(query_targets.tokens)], sizes
        ).each(),
    ):
        row = TokenGroup.of(nodes.take(idx), [token_sets[i] for i in idx]).as_row()
        yield row.append_column("host", pa.array([target]))


class TokenGroupIndex:
    """Similarity index over a materialized ``sets_df``, with rows of a ``node`` and its non-empty, sorted ``tokens``."""

    def __init__(
        self,
        sets_df: DataFrame,
        threshold: JaccardThreshold,
        max_members: int = MAX_GROUP_MEMBERS,
    ):
        if not 0 < max_members <= MAX_GROUP_MEMBERS:
            raise ValueError(f"a group has from 1 to {MAX_GROUP_MEMBERS} members")
        self._sets, self._threshold = sets_df, threshold
        node_type = self._node_type = sets_df.schema["node"].dataType.simpleString()
        # Tokens are hashes, so the smallest few form a MinHash signature that sorts similar sets next to each other.
        sort_keys = [*(get("tokens", i) for i in range(3)), size("tokens"), col("node")]
        self._group_columns = f"nodes array<{node_type}>, union array<bigint>, places array<int>, sizes array<bigint>"
        sorted_sets = sets_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        groups = sorted_sets.mapInArrow(
            partial(_pack_groups, max_members), self._group_columns
        )
        groups_with_id = groups.withColumn("group", monotonically_increasing_id())
        self.groups = materialize(
            groups_with_id, "token-groups", rows_at_once=GROUP_BATCH_SIZE
        )
        self.matrix = materialize(self._shared_entries(), "token-group-matrix")
        self._probes = materialize(self._chosen_probes(), "probes")

    def _shared_entries(self) -> DataFrame:
        """Return the ``(group, token)`` entries for tokens that occur in more than one group.

        ``spread`` is the number of groups containing the token, and ``first`` is the smallest of their ids.
        """
        entries = self.groups.select("group", explode("union").alias("token"))
        token_stats = entries.groupBy("token").agg(
            count("*").alias("spread"), F.min("group").alias("first")
        )
        shared = materialize(token_stats.filter(col("spread") > 1), "shared-tokens")
        candidates, _ = BloomFilter(shared, "token").split(entries)
        return left_join_salted(
            candidates, shared, ["token"], spread_by="group"
        ).filter(col("spread").isNotNull())

    def _chosen_probes(self) -> DataFrame:
        """Return one row per ``node`` and probe ``token``, with the node's source group (``home``)."""
        threshold = self._threshold

        def select_probes(group_row: pa.Table, shared: pa.Table) -> pa.Table:
            group = TokenGroup.in_row(group_row, 0)
            group_counts = np.ones(len(group.union), np.int64)
            group_counts[np.searchsorted(group.union, shared["token"].to_numpy())] = (
                shared["spread"].to_numpy()
            )
            probes = pa.table(group.probes(group_counts, threshold))
            probes = probes.append_column(
                "home", pa.repeat(group_row["group"][0], len(probes))
            )
            return probes.join(
                shared.select(["token", "first"]), "token", use_threads=False
            )

        cogrouped = self.groups.groupBy("group").cogroup(self.matrix.groupBy("group"))
        return cogrouped.applyInArrow(
            select_probes,
            f"node {self._node_type}, token bigint, home bigint, first bigint",
        )

    def _lookups(self, ranks: DataFrame) -> DataFrame:
        """Find each probe's target groups (``hosts``): those containing its token and a member of higher ``rank``.

        An edge can be found from either endpoint, so probing from the lower-ranked one is enough. A probe reads its
        token's posting list whole, or per ``stripe`` if it is long, and skips lists with no higher-ranked member.
        """
        members = self.groups.select("group", explode("nodes").alias("node")).join(
            ranks, "node"
        )
        entries = self.matrix.join(
            members.groupBy("group").agg(F.max("rank").alias("highest")), "group"
        )
        stripe = pmod(xxhash64("group"), ceil(col("spread") / GROUPS_PER_STRIPE)).alias(
            "stripe"
        )
        posting_lists = entries.groupBy("token", stripe).agg(
            collect_list(struct("group", "highest")).alias("row"),
            F.max("highest").alias("highest"),
        )
        joined = left_join_salted(
            self._probes.join(ranks, "node"), posting_lists, ["token"], spread_by="home"
        )
        targets = F.filter("row", lambda entry: col("rank") < entry["highest"])["group"]
        return joined.filter(col("rank") < col("highest")).withColumn("hosts", targets)

    def _at_home(self, emit_edges: EdgeEmitter, schema: str) -> DataFrame:
        """Return the edges within each group. The union contains all of its members' tokens, so none are pruned."""
        threshold = self._threshold

        def match_within_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in (TokenGroup.in_row(batch, i) for i in range(len(batch))):
                    queries = group.own_sets()
                    yield from emit_edges(
                        group, group.nodes, queries, group.matches(queries, threshold)
                    )

        return self.groups.mapInArrow(match_within_groups, schema).filter(
            col("one") != col("other")
        )

    def _parties(self, lookups: DataFrame) -> DataFrame:
        """Batch the queries by source group (``home``) and target group (``host``).

        Queries from the same source are similar and share most tokens, so each batch is packed as a ``TokenGroup``.
        """
        cross_group = lookups.withColumn(
            "hosts", array_remove("hosts", col("home"))
        ).filter(size("hosts") > 0)
        targets = array_distinct(flatten(collect_set("hosts"))).alias("hosts")
        queries = (
            cross_group.groupBy("node", "home", "stripe")
            .agg(targets)
            .join(self._sets.hint("merge"), "node")
        )
        return queries.groupBy("home", "stripe").applyInArrow(
            _pack_probes_by_target, f"{self._group_columns}, host bigint"
        )

    def _visited(
        self, lookups: DataFrame, emit_edges: EdgeEmitter, schema: str
    ) -> DataFrame:
        """Return each ``node``'s edges into its target groups (``hosts``). Hot groups are salted across tasks."""
        threshold = self._threshold

        def match_queries(query_rows: pa.Table, group_row: pa.Table) -> pa.Table:
            if not len(query_rows):
                return pa.table({})
            group = TokenGroup.in_row(group_row, 0)
            batches = [TokenGroup.in_row(query_rows, i) for i in range(len(query_rows))]
            queries = TokenSets.chained([batch.own_sets() for batch in batches])
            empty_match = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
            matches = [empty_match, *group.matches(queries, threshold)]
            nodes = pa.concat_arrays([batch.nodes for batch in batches])
            return pa.Table.from_batches(emit_edges(group, nodes, queries, matches))

        # A query's cost is its token count plus one potential edge per group member.
        cost = size("places") + size("nodes") * MAX_GROUP_MEMBERS
        batches_with_id = self._parties(lookups).withColumns(
            {"party": monotonically_increasing_id(), "cost": cost}
        )
        query_batches = materialize(
            batches_with_id, "parties", rows_at_once=GROUP_BATCH_SIZE
        )
        salt_counts = query_batches.groupBy("host").agg(
            ceil(F.sum("cost") / PROBE_BATCH_TOKENS).alias("parts")
        )
        salt = pmod(xxhash64("party"), col("parts"))
        salted = left_join_salted(
            query_batches, salt_counts, ["host"], spread_by="party"
        ).withColumn("host_part", salt)
        replicas = self.groups.hint("merge").join(
            salt_counts.withColumnRenamed("host", "group"), "group"
        )
        replicas = replicas.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        ).drop("parts")
        cogrouped = salted.groupBy("host", "host_part").cogroup(
            replicas.groupBy("group", "part")
        )
        return cogrouped.applyInArrow(match_queries, schema)

    def pairs(self) -> DataFrame:
        """Return each similar pair once: the smaller node ``one``, the larger ``other`` and their ``similarity``."""
        schema = f"one {self._node_type}, other {self._node_type}, similarity double"
        lookups = self._lookups(
            self._sets.select("node", col("node").alias("rank")).distinct()
        )
        edges = self._at_home(_emit_all_edges, schema).union(
            self._visited(lookups, _emit_all_edges, schema)
        )
        canonical_edges = edges.filter(col("one") < col("other"))
        return canonical_edges.groupBy("one", "other").agg(
            F.max("similarity").alias("similarity")
        )

    def components(self) -> DataFrame:
        """Label each connected ``node`` with the smallest node in its ``component``, without enumerating all edges.

        The first pass compares each set only with its own group and the first group of each probe, which already
        connects a cluster of near-duplicates. The second pass checks the remaining candidates, but only from the
        smaller of two components, so members of the same cluster, however large, are not compared again.
        """
        schema = f"one {self._node_type}, other {self._node_type}"
        first_lookups = self._probes.withColumns(
            {"hosts": array("first"), "stripe": lit(0)}
        )
        edges = self._at_home(_emit_spanning_edges, schema).union(
            self._visited(first_lookups, _emit_spanning_edges, schema)
        )
        initial_components = connected_components(edges)
        sizes = with_group_aggregates(
            initial_components, ["component"], "node", size=PartialAggregate.count()
        )
        rank = struct(
            coalesce("size", lit(1)).alias("size"),
            coalesce("component", "node").alias("component"),
        )
        ranks = (
            self._sets.select("node")
            .distinct()
            .join(sizes, "node", "left")
            .select("node", rank.alias("rank"))
        )
        remaining_targets = array_remove("hosts", col("first"))
        remaining_lookups = self._lookups(materialize(ranks, "ranks")).withColumn(
            "hosts", remaining_targets
        )
        remaining_edges = self._visited(remaining_lookups, _emit_spanning_edges, schema)
        return connected_components(
            initial_components.toDF("one", "other").union(remaining_edges)
        )
