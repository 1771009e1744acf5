"""Pack text pieces into training sequences of fixed length by constrained best fit.

Sequences that are still open are kept in order of the room left in them, with bitmaps of the
duplicate clusters and of the sources in them. Each piece goes to the fullest sequence that it
fits into and that accepts it: the search starts at the smallest sufficient room and goes on to
the next until a sequence has no conflict. A sequence takes one piece of a cluster, so copies
never meet, and no more pieces of a source that has filled its share. Where no other source is
left to fill the room, that limit ends, so sequences are full whatever the corpus holds.

Pieces are dealt to groups of bounded size by a hash, and each group is packed by itself. A
large source or cluster is therefore spread over all groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.exact_dedup import squeezed
from tablekit.llm.folds import chunks_of

#: Characters in one packing group; a group and its texts must fit into the memory of one task.
GROUP_CHARS = 8_000_000


class OpenSequences:
    """Sequences in order of the room left in them: a binary tree over all rooms up to ``capacity``.

    Every node holds the bitmap of the sequences below it. One look at a node therefore tells
    whether any of them is free of conflict, and a search passes over full branches at once.
    """

    def __init__(self, capacity: int):
        self.first = 1 << capacity.bit_length()  # the leaf of room 0
        self.nodes: dict[int, int] = defaultdict(int)

    def toggle(self, room: int, sequence: int) -> None:
        """Add the sequence with this room, or take it out."""
        node, bit = self.first + room, 1 << sequence
        while node:
            self.nodes[node] ^= bit
            node >>= 1

    def tightest(self, length: int, conflicts: int) -> tuple[int, int] | None:
        """Room and number of the fullest sequence with room for ``length`` that isn't in ``conflicts``."""
        node, accepted = self.first + length, ~conflicts
        while not self.nodes.get(node, 0) & accepted:
            while node & 1:  # nothing larger below the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.first:
            node *= 2
            node += not self.nodes.get(node, 0) & accepted
        found = self.nodes[node] & accepted
        return node - self.first, (found & -found).bit_length() - 1


def pack(lengths: Sequence[int], clusters: Sequence[int], sources: Sequence[object], capacity: int,
         source_share: float = 0.5) -> list[int]:
    """The sequence number of each piece. Longer pieces are placed first.

    A sequence that holds ``source_share`` of its capacity from one source takes no more of it.
    Pieces that only this keeps out wait until all others are placed, and then go anywhere.
    """
    rooms = OpenSequences(capacity)
    with_cluster: dict[int, int] = defaultdict(int)
    with_enough: dict[object, int] = defaultdict(int)
    held: Counter = Counter()
    out, n_sequences = [0] * len(lengths), 0
    pieces = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for limited in (True, False):
        waiting = []
        for piece in pieces:
            length, cluster, source = lengths[piece], clusters[piece], sources[piece]
            copies = with_cluster[cluster]
            found = rooms.tightest(length, copies | with_enough[source] if limited else copies)
            if found:
                room, target = found
                rooms.toggle(room, target)
            elif limited and rooms.tightest(length, copies):
                waiting.append(piece)
                continue
            else:
                room, target = capacity, n_sequences
                n_sequences += 1
            if room > length:
                rooms.toggle(room - length, target)
            with_cluster[cluster] |= 1 << target
            held[source, target] += length
            if held[source, target] >= source_share * capacity:
                with_enough[source] |= 1 << target
            out[piece] = target
        pieces = waiting
    return out


def pack_documents(docs: DataFrame, capacity: int = 8192, source_share: float = 0.5, cluster: Column | None = None,
                   doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per piece of text with its place in a sequence of ``capacity`` characters.

    Columns: ``sequence_id``, ``position`` (order in the sequence), ``start`` (first character in
    it), ``doc_id``, ``piece`` (number within the document), ``length``, ``source`` and ``text``.
    A text longer than ``capacity`` is cut into full pieces and a rest, and the pieces of a
    document in order give back its text. ``cluster`` names groups of duplicates; without it
    texts that are equal but for white space are one. Empty and null texts take no room and
    give no row. A null source is a source of its own, and ``source_share`` is the part of a
    sequence that one source may fill while others are left. Repeated rows are packed as copies.
    """
    cluster = F.xxhash64(squeezed(text)) if cluster is None else cluster
    rows = docs.where(F.char_length(text) > 0).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        F.col(source).cast("string").alias("source"), cluster.cast("long").alias("cluster"))
    total = rows.agg(F.sum(F.char_length("text").cast("long"))).first()[0] or 0
    groups = total // GROUP_CHARS + 1
    kind = dict(rows.dtypes)["doc_id"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in chunks_of(500)(batches):
            pieces = [
                (row.doc_id, n, row.text[start : start + capacity], row.source, row.cluster)
                for row in block.itertuples(index=False)
                for n, start in enumerate(range(0, len(row.text), capacity))
            ]
            yield pd.DataFrame(pieces, columns=["doc_id", "piece", "text", "source", "cluster"])

    pieces = rows.mapInPandas(cut, f"doc_id {kind}, piece int, text string, source string, cluster long")
    # The pieces of one long document must not all conflict: only equal piece numbers are copies.
    dealt = pieces.withColumns({
        "group": F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)),
        "cluster": F.xxhash64("cluster", "piece"),
    })

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "text"], ignore_index=True)
        group["length"] = group["text"].str.len()
        sources = group["source"].where(group["source"].notna(), None)
        numbers = pack(group["length"].tolist(), group["cluster"].tolist(), sources.tolist(), capacity, source_share)
        group["sequence_id"] = [(int(key[0]) << 32) + n for n in numbers]
        placed = group.groupby("sequence_id")
        group["position"] = placed.cumcount()
        group["start"] = placed["length"].cumsum() - group["length"]
        return group[["sequence_id", "position", "start", "doc_id", "piece", "length", "source", "text"]]

    return dealt.groupBy("group").applyInPandas(
        place,
        f"sequence_id long, position int, start int, doc_id {kind}, piece int, length int, source string, text string",
    )
