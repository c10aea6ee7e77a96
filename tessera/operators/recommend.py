"""Genre-filtered top-k recommendation and catalogue genre operators.

Genre matching is a case-insensitive plain substring test: a request's genre
text ``g`` matches an item when ``lower(g)`` occurs in ``lower(genres)``; the
empty text matches every item, ``%`` and ``|`` are literal characters.

A substring test is a non-equi predicate, which Spark can only run as a
nested-loop join.  Instead every distinct lower-cased genres string is
expanded into its substrings (up to the longest request text, so the
expansion is bounded by the catalogue and the requests, not by a product of
the two), and requests meet items through ordinary equi-joins:

    request text  ==  substring of genres string  ->  genres string  ->  items

Scoring never forms one row per (request, item) pair: request keys and
candidates are grouped into blocks, each (user block, item block) pair is
scored with one matrix product in an Arrow-batched NumPy kernel that keeps
each user's best k, and ``row_number() <= k`` merges the blocks' winners.  Requests are
first reduced to distinct ``(user, text)`` keys, so a user who asks for the
same genre many times is scored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _substrings(text: str, max_len: str) -> F.Column:
    """All substrings of ``text`` of length 0..``max_len`` (both SQL expressions)."""
    return F.expr(
        f"array_distinct(array_union(array(''), CASE WHEN length({text}) = 0 THEN array() "
        f"ELSE flatten(transform(sequence(1, length({text})), st -> "
        f"transform(sequence(1, least({max_len}, length({text}) - st + 1)), "
        f"ln -> substring({text}, st, ln)))) END))")


def genre_matches(request_texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(genre_key, item_id)`` for every distinct request text and matching item.

    ``request_texts`` has a ``genre_key`` column (already lower-cased).  The
    output holds one row per matching pair, so its size is that of the answer.
    """
    keys = request_texts.select("genre_key").distinct()
    max_len = keys.agg(F.max(F.length("genre_key"))).scalar()
    genre_strings = catalog.select(F.lower(F.col("genres")).alias("lg")).distinct()
    expanded = genre_strings.select("lg", max_len.alias("_max_len"))
    pieces = expanded.select(
        "lg", F.explode(_substrings("lg", "coalesce(_max_len, 0)")).alias("genre_key"))
    matched = pieces.join(keys, "genre_key", "inner")
    items = catalog.select("item_id", F.lower(F.col("genres")).alias("lg"))
    return matched.join(items, "lg", "inner").select("genre_key", "item_id")


def genre_match_counts(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(request_id, matches)``: catalogue items each request's genre text matches."""
    keyed = requests.withColumn("genre_key", F.lower(F.col("genre")))
    counts = genre_matches(keyed, catalog).groupBy("genre_key").agg(
        F.count(F.lit(1)).alias("matches"))
    return keyed.join(counts, "genre_key", "left").select(
        "request_id", F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"))


def distinct_genres(catalog: DataFrame) -> DataFrame:
    """``(genre, items)``: each ``|``-separated genre name and the items carrying it."""
    names = catalog.select("item_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
    return names.groupBy("genre").agg(F.count_distinct("item_id").alias("items"))


def _top_k_kernel(k: int, cells: int = 1 << 20):
    """Score each (user block, item block) row with matrix products; keep top ``k``.

    For every user of the block the ``k`` best items of the item block are
    kept, highest score first and smaller item id on a tie.  At most about
    ``cells`` scores are held at a time.
    """
    import numpy as np
    import pyarrow as pa

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            ublocks, iblocks = b.column("_users"), b.column("_items")
            u_off, i_off = ublocks.offsets.to_numpy(), iblocks.offsets.to_numpy()
            u_flat, i_flat = ublocks.flatten(), iblocks.flatten()
            u_ids = u_flat.field("user_id").to_numpy(zero_copy_only=False)
            i_ids = i_flat.field("item_id").to_numpy(zero_copy_only=False)
            u_vec = u_flat.field("uf").flatten().to_numpy(zero_copy_only=False)
            i_vec = i_flat.field("vf").flatten().to_numpy(zero_copy_only=False)
            rank = len(u_vec) // max(1, len(u_ids))
            u_vec = u_vec.reshape(-1, rank)
            i_vec = i_vec.reshape(-1, rank)
            for row in range(b.num_rows):
                us = slice(u_off[row] - u_off[0], u_off[row + 1] - u_off[0])
                its = slice(i_off[row] - i_off[0], i_off[row + 1] - i_off[0])
                # by rising id, so that the first of equal scores has the smaller one
                order = np.argsort(i_ids[its], kind="stable")
                ids, vectors = i_ids[its][order], i_vec[its][order].T
                users, factors = u_ids[us], u_vec[us]
                n_top, step = min(k, len(ids)), max(1, cells // max(1, len(ids)))
                top = np.empty((len(users), n_top), np.int64)
                best = np.empty((len(users), n_top))
                for start in range(0, len(users), step):
                    part = slice(start, start + step)
                    scores = factors[part] @ vectors
                    each = np.arange(len(scores))
                    for place in range(n_top):
                        found = scores.argmax(axis=1)
                        top[part, place], best[part, place] = found, scores[each, found]
                        scores[each, found] = -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(users, n_top), pa.int32()),
                     pa.repeat(b.column("genre_key")[row], top.size),
                     pa.array(ids[top].reshape(-1), pa.int32()), pa.array(best.reshape(-1), pa.float64())],
                    names=["user_id", "genre_key", "item_id", "prediction"])

    return run


def _blocks(df: DataFrame, id_col: str, vec: str, size: int, name: str) -> DataFrame:
    """Group a genre's rows into about ``ceil(n / size)`` blocks by id hash.

    Returns ``(genre_key, _<name>, _<name>_count, _<name>s)``: block number, the
    number of blocks of that genre, and the block's (id, vector) list.
    """
    counts = df.groupBy("genre_key").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias(f"_{name}_count"))
    salted = df.join(counts, "genre_key").withColumn(
        f"_{name}", F.pmod(F.xxhash64(id_col), F.col(f"_{name}_count")).cast("int"))
    return salted.groupBy("genre_key", f"_{name}", f"_{name}_count").agg(
        F.collect_list(F.struct(id_col, vec)).alias(f"_{name}s"))


def _paired(users: DataFrame, items: DataFrame, on: list[str]) -> DataFrame:
    """Join blocks of users and items, spread over all shuffle partitions.

    Blocks are small and take long to score, so tasks must not be merged by size.
    """
    n = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return users.repartition(n, *on).join(items.repartition(n, *on), on, "inner")


def _block_top_k(asked: DataFrame, candidates: DataFrame, k: int, items_per_block: int,
                 users_per_block: int) -> DataFrame:
    """Per query key, the top ``k`` candidates of each item block of its genre.

    Query keys and candidate items of a genre are grouped into blocks of
    about ``users_per_block`` and ``items_per_block`` rows (bounds set by the
    parameters, not by the data).  Every user block meets every item block
    of its genre once, through a join on (genre, user block, item block) so
    the block pairs of a genre matching everything spread over many tasks.
    The NumPy kernel scores a block pair with one matrix product and keeps
    each user's best ``k``: no row per (user, item) pair is formed, and the
    data moved is per block, not per pair.
    """
    users = _blocks(asked, "user_id", "uf", users_per_block, "user")
    items = _blocks(candidates, "item_id", "vf", items_per_block, "item")
    item_counts = items.select("genre_key", "_item_count").distinct()
    user_counts = users.select("genre_key", "_user_count").distinct()
    users_rep = users.join(item_counts, "genre_key").withColumn(
        "_item", F.explode(F.sequence(F.lit(0), F.col("_item_count") - 1)))
    items_rep = items.join(user_counts, "genre_key").withColumn(
        "_user", F.explode(F.sequence(F.lit(0), F.col("_user_count") - 1)))
    pairs = _paired(users_rep.select("genre_key", "_user", "_item", "_users"),
                    items_rep.select("genre_key", "_user", "_item", "_items"),
                    ["genre_key", "_user", "_item"])
    return pairs.select("genre_key", "_users", "_items").mapInArrow(
        _top_k_kernel(k), "user_id int, genre_key string, item_id int, prediction double")


def recommend_top_k(requests: DataFrame, catalog: DataFrame, factors: DataFrame,
                    k: int = 5, rank: int | None = None, items_per_block: int = 512,
                    users_per_block: int = 256, stage=None) -> DataFrame:
    """Top ``k`` catalogue items of the requested genre for each request's user.

    Candidates are catalogue items known to the model whose genres match the
    request.  Items the user already rated may be recommended; an unknown
    user gets no rows.  Ties in the prediction go to the smaller item id.
    Output: ``(request_id, rank, item_id, title, prediction)``.
    ``stage(df)``, when given, materialises the candidate table (genre text,
    item, factors), which the blocking reads twice.  ``rank`` (the factor
    width) is accepted for symmetry with the scoring operators.
    """
    keyed = requests.withColumn("genre_key", F.lower(F.col("genre")))
    query_keys = keyed.select("user_id", "genre_key").distinct()
    users = factors.filter(F.col("side") == "user").select(
        F.col("id").alias("user_id"), F.col("factors").alias("uf"))
    items = factors.filter(F.col("side") == "item").select(
        F.col("id").alias("item_id"), F.col("factors").alias("vf"))
    candidates = genre_matches(query_keys, catalog).join(items, "item_id", "inner")
    if stage is not None:
        candidates = stage(candidates)
    asked = query_keys.join(users, "user_id", "inner")
    scored = _block_top_k(asked, candidates, k, items_per_block, users_per_block)
    w = Window.partitionBy("user_id", "genre_key").orderBy(F.desc("prediction"), "item_id")
    top = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    titled = top.join(catalog.select("item_id", "title"), "item_id", "inner")
    return keyed.select("request_id", "user_id", "genre_key").join(
        titled, ["user_id", "genre_key"], "inner").select(
        "request_id", F.col("rank").cast("int"), "item_id", "title", "prediction")


def recommend_all_users(factors: DataFrame, catalog: DataFrame, k: int = 5,
                        items_per_block: int = 8192, users_per_block: int = 2048,
                        stage=None) -> DataFrame:
    """Top ``k`` catalogue items for every user the model knows, any genre.

    The same blocked scoring as :func:`recommend_top_k` without genres:
    users and catalogue items known to the model are hashed into blocks
    (block counts come from scalar subqueries over the two sides), every user
    block meets every item block through a join on the two block numbers,
    and each pair is scored with one matrix product.  Output: ``(user_id,
    rank, item_id, title, prediction)``, ties to the smaller item id.
    """
    users = factors.filter(F.col("side") == "user").select(
        F.col("id").alias("user_id"), F.col("factors").alias("uf"))
    items = factors.filter(F.col("side") == "item").select(
        F.col("id").alias("item_id"), F.col("factors").alias("vf"))
    candidates = catalog.select("item_id").join(items, "item_id", "inner")
    if stage is not None:
        candidates = stage(candidates)
    n_users = users.agg(F.ceil(F.count(F.lit(1)) / F.lit(users_per_block))).scalar()
    n_items = candidates.agg(F.ceil(F.count(F.lit(1)) / F.lit(items_per_block))).scalar()
    user_blocks = (users.withColumn("_user", F.pmod(F.xxhash64("user_id"), n_users))
                   .groupBy("_user").agg(F.collect_list(F.struct("user_id", "uf")).alias("_users"))
                   .withColumn("_item", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                             n_items - 1))))
    item_blocks = (candidates.withColumn("_item", F.pmod(F.xxhash64("item_id"), n_items))
                   .groupBy("_item").agg(F.collect_list(F.struct("item_id", "vf")).alias("_items"))
                   .withColumn("_user", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                             n_users - 1))))
    pairs = _paired(user_blocks, item_blocks, ["_user", "_item"])
    scored = pairs.select(F.lit("").alias("genre_key"), "_users", "_items").mapInArrow(
        _top_k_kernel(k), "user_id int, genre_key string, item_id int, prediction double")
    w = Window.partitionBy("user_id").orderBy(F.desc("prediction"), "item_id")
    top = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(catalog.select("item_id", "title"), "item_id", "inner").select(
        "user_id", F.col("rank").cast("int"), "item_id", "title", "prediction")


def _shared_raters_kernel(k: int, rows: int = 256):
    """Count the shared raters of two blocks of items and keep each item's best ``k`` of the other block.

    The rows of one pair of blocks follow each other: the ids and rater counts
    of both blocks, then each user's items as places in the blocks.
    """
    import numpy as np
    import pyarrow as pa

    def best(common, ids, raters, other_ids, other_raters):
        for start in range(0, len(ids), rows):
            part = slice(start, start + rows)
            shared = common[part]
            share = shared / (raters[part, None] + other_raters - shared)
            each = np.arange(len(shared))
            for _ in range(min(k, len(other_ids))):
                top = share.max(axis=1)
                found = top > 0
                if not found.any():
                    break
                # places rise with the ids, so the first of equals has the smaller id
                place = np.where(share == top[:, None], shared, 0).argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part][found], pa.int32()), pa.array(other_ids[place[found]], pa.int32()),
                     pa.array(shared[each, place][found], pa.int64()), pa.array(top[found], pa.float64())],
                    names=["item_id", "similar_item_id", "common", "similarity"])
                share[each, place] = 0

    def finished(pair, sides, common):
        if common is None:  # a block without items
            return
        one, other = sides
        if pair[0] == pair[1]:
            np.fill_diagonal(common, 0)
        else:
            yield from best(common.T, *other, *one)
        yield from best(common, *one, *other)

    def run(batches):
        pair, sides, common = None, [], None
        for b in batches:
            keys = zip(*(b.column(c).to_pylist() for c in ("x_block", "y_block", "part")), strict=True)
            (x_at, x_all), (y_at, y_all) = (
                ((b.column(c).offsets.to_numpy() - b.column(c).offsets[0].as_py()).tolist(),
                 b.column(c).flatten().to_numpy()) for c in ("x", "y"))
            for row, (x_block, y_block, part) in enumerate(keys):
                if pair != (x_block, y_block):
                    yield from finished(pair, sides, common)
                    pair, sides, common = (x_block, y_block), [], None
                x, y = x_all[x_at[row]:x_at[row + 1]], y_all[y_at[row]:y_at[row + 1]]
                if part == 2:
                    common[x[:, None], y] += 1
                    continue
                sides.append((x.copy(), y.astype(np.int64)))
                if len(sides) == 2:
                    common = np.zeros([len(ids) for ids, _ in sides], np.int32)
        yield from finished(pair, sides, common)

    return run


def most_similar_items(ratings: DataFrame, k: int = 5, basket: int = 4096, stage=None) -> DataFrame:
    """``(item_id, rank, similar_item_id, common, similarity)``: the ``k`` items with the most shared raters.

    ``common`` users rated both; ``similarity`` is their share of the users
    who rated either.  Ties go to the larger ``common``, then the smaller id.

    The items are dealt into blocks of about ``basket``.  A task counts the
    shared raters of two blocks in one matrix while the users' item lists pass
    by, and keeps ``k`` items for each: pairs of items are never rows, however
    many items a user rated.  ``stage(df)``, when given, materialises the
    distinct (user, item) pairs, which are read three times.
    """
    rated = ratings.select("user_id", "item_id").where("item_id is not null").distinct()
    if stage is not None:
        rated = stage(rated)
    raters = rated.groupBy("item_id").agg(F.count("*").cast("int").alias("raters"))
    n_blocks = raters.agg(F.ceil(F.count("*") / basket).cast("int")).scalar()
    items = raters.withColumn("block", F.pmod(F.xxhash64("item_id"), n_blocks).cast("int")).withColumn(
        "place", F.row_number().over(Window.partitionBy("block").orderBy("item_id")) - 1)
    blocks = items.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("item_id", "raters"))).alias("items")).select(
        "block", F.col("items.item_id").alias("x"), F.col("items.raters").alias("y"), n_blocks.alias("n"))
    first = blocks.select(F.col("block").alias("x_block"), F.explode(F.expr("sequence(block, n - 1)")).alias("y_block"),
                          F.lit(0).alias("part"), "x", "y")
    second = blocks.select(F.explode(F.expr("sequence(0, block)")).alias("x_block"), F.col("block").alias("y_block"),
                           F.lit(1).alias("part"), "x", "y")
    lists = rated.where("user_id is not null").join(items.select("item_id", "block", "place"), "item_id").groupBy(
        "user_id", "block").agg(F.collect_list("place").alias("places")).groupBy("user_id").agg(
        F.collect_list(F.struct("block", "places")).alias("lists"))
    users = lists.select("lists", F.explode("lists").alias("one")).select(
        "one", F.explode(F.expr("filter(lists, l -> l.block >= one.block)")).alias("other")).select(
        F.col("one.block").alias("x_block"), F.col("other.block").alias("y_block"), F.lit(2).alias("part"),
        F.col("one.places").alias("x"), F.col("other.places").alias("y"))
    scored = first.unionByName(second).unionByName(users).repartition("x_block", "y_block").sortWithinPartitions(
        "x_block", "y_block", "part").mapInArrow(
        _shared_raters_kernel(k), "item_id int, similar_item_id int, common long, similarity double")
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("common"), "similar_item_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", F.col("rank").cast("int").alias("rank"), "similar_item_id", "common", "similarity")
