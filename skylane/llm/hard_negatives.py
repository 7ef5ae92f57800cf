"""Hard negatives for contrastive training: rows of another label that score almost as high
for an anchor as its positives.

Anchors that point in similar directions form a cluster. The score of a row for any of them is
at most |anchor| |row| cos(angle between row and cluster centre, less the cluster's widest
angle). So the rows are sorted by this bound once for each cluster, and every anchor walks that
list until no row behind can enter its results. What is found is exact.

Tasks do this over their own rows, and the best of all tasks are merged. Anchors are sent to
them in blocks of bounded size; each block reads the rows once for positives and once for
negatives.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from skylane.llm.tables import saved

#: Numbers in the anchor vectors of a block: 32 MB.
BLOCK = 4_000_000
#: Rows that a task sorts at a time, and those that are scored in one step of the walk.
ROWS, STEP = 32_768, 512
#: What rounding may add to a bound, as a share of it.
SLACK = 1e-6


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """A row of numbers for each vector; short ones end in zeros."""
    offsets = vectors.offsets.to_numpy()
    sizes, values = np.diff(offsets), vectors.values.to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values[offsets[0]:offsets[-1]]
    return out


def clusters(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """The members, the centre and the widest angle of about as many clusters as each has members."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)
    centres = unit[:: max(1, round(len(unit) ** 0.5))]
    for _ in range(5):
        nearest = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, lengths, out=centres.copy(), where=lengths > 0)
    nearest = np.argmax(unit @ centres.T, axis=1)
    members = (np.flatnonzero(nearest == c) for c in range(len(centres)))
    return [(m, centres[c], float(np.arccos(np.clip(unit[m] @ centres[c], -1, 1)).max())) for c, m in enumerate(members) if m.size]


def best(scores: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores of each line with their ids; of equal scores, the smaller ids."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :size]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def walk(anchors: np.ndarray, ids: np.ndarray, rows: np.ndarray, bounds: np.ndarray, least: np.ndarray, size: int,
         allowed: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor of a cluster, the best ``size`` rows that are allowed and reach its least
    score. ``bounds`` has the highest score of each row for an anchor of length 1, and
    allowed(anchors' numbers, rows' numbers, scores) says which pairs count."""
    order = np.argsort(-bounds)
    lengths = np.linalg.norm(anchors, axis=1)
    scores, found = np.full((len(anchors), size), -np.inf), np.zeros((len(anchors), size), np.int64)
    going = np.arange(len(anchors))
    for k in range(0, len(order), STEP):
        bound = lengths[going] * bounds[order[k]]
        going = going[bound + SLACK * np.abs(bound) + SLACK >= np.maximum(scores[going, -1], least[going])]
        if not going.size:
            break
        part = order[k:k + STEP]
        new = anchors[going] @ rows[part].T
        new[~(allowed(going, part, new) & (new >= least[going, None]))] = -np.inf
        some = (new >= scores[going, -1:]).any(axis=1) & (new > -np.inf).any(axis=1)
        at = going[some]
        scores[at], found[at] = best(np.hstack([scores[at], new[some]]), np.hstack([found[at], np.broadcast_to(ids[part], (at.size, part.size))]), size)
    return scores, found


def _merge(task: dict[int, tuple[np.ndarray, np.ndarray]], key: int, scores: np.ndarray, ids: np.ndarray, size: int) -> None:
    old = task.get(key)
    task[key] = best(np.hstack([old[0], scores]), np.hstack([old[1], ids]), size) if old else (scores, ids)


def _search(rows: DataFrame, width: int, anchors: dict[str, np.ndarray], least: np.ndarray, most: np.ndarray, same: bool, size: int) -> DataFrame:
    """For each line of ``anchors`` (number, id, label, vector), its best rows of the same label or
    of others with scores from least to most: (number, vec_id, score)."""
    groups = clusters(anchors["vector"])

    def allowed(members: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> Callable:
        def judge(i: np.ndarray, j: np.ndarray, scores: np.ndarray) -> np.ndarray:
            at = members[i]
            alike = anchors["label"][at][:, None] == labels[j]
            return (alike & (anchors["id"][at][:, None] != ids[j]) if same else ~alike) & (scores <= most[at, None])
        return judge

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def take(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors = _matrix(table.column("vector").chunk(0), width)
            norms = np.linalg.norm(vectors, axis=1)
            for c, (members, centre, widest) in enumerate(groups):
                cosines = np.divide(vectors @ centre, norms, out=np.ones(len(norms)), where=norms > 0)
                bounds = norms * np.cos(np.maximum(np.arccos(np.clip(cosines, -1, 1)) - widest, 0))
                floor = np.maximum(least[members], found[c][0][:, -1]) if c in found else least[members]
                _merge(found, c, *walk(anchors["vector"][members], ids, vectors, bounds, floor, size, allowed(members, labels, ids)), size)

        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held, n = [*held, batch], n + batch.num_rows
            if n >= ROWS:
                take(held)
                held, n = [], 0
        if held:
            take(held)
        for c, (scores, ids) in found.items():
            i, j = np.nonzero(scores > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(groups[c][0][i]), pa.array(ids[i, j]), pa.array(scores[i, j].astype(np.int64))], ["number", "vec_id", "score"])

    top = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "vec_id"))
    return rows.mapInArrow(run, "number long, vec_id long, score long").withColumn("rank", top).where(F.col("rank") <= size)


def mine(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its best ``n_positives`` other rows of the same label, the best
    ``n_negatives`` rows of other labels that score at least ``percent`` percent of the positive
    and not more than it: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` have ``vec_id``, ``label`` and ``vector``, an array of whole numbers. Scores are inner
    products; equal ones are in order of vec_id. Rows with a null in any of these (elements
    included), or with an element that isn't finite, take no part. Of rows with one vec_id, that
    with the smallest label and vector counts. A shorter vector is taken to end in zeros."""
    values = F.transform("vector", lambda x: x.cast("double"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~x.cast("double").isin(float("nan"), float("inf"), float("-inf")))
    sound = rows.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), values.alias("vector")).alias("row")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    each = saved(sound.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    width = max(1, each.agg(F.max(F.size("vector"))).first()[0] or 0)
    chosen = each.where(is_anchor)
    blocks = -(-chosen.count() * width // BLOCK)
    dealt = saved(chosen.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))), "anchors")

    found = []
    for block in range(blocks):
        held = dealt.where(F.col("block") == block).toArrow().combine_chunks()
        if not held.num_rows:
            continue
        anchors = {"id": held["vec_id"].to_numpy(), "label": held["label"].to_numpy(), "vector": _matrix(held["vector"].chunk(0), width)}
        open_ = np.full(held.num_rows, np.inf)
        positives = _search(each, width, anchors, -open_, open_, True, n_positives).toArrow()
        number, score = positives["number"].to_numpy(), positives["score"].to_numpy()
        asked = {k: v[number] for k, v in anchors.items()}
        # No score is both at most a negative one and at least a smaller share of it.
        least = np.where(score < 0, np.inf, -(-score * percent // 100))
        negatives = _search(each, width, asked, least, score.astype(float), False, n_negatives)
        pairs = pa.table({"number": np.arange(len(number)), "anchor_id": asked["id"], "positive_id": positives["vec_id"], "positive_score": score})
        pairs = rows.sparkSession.createDataFrame(pairs)
        found.append(saved(negatives.join(pairs, "number").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    none = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return functools.reduce(DataFrame.union, found or [none])
