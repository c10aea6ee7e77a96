"""Topic jobs over ``headline_lines`` and ``new_headlines``.

Two models feed the same operators: formula-defined stand-ins (8-wide word
vectors from a hash, 20 fixed centres), which make every step exactly
checkable, and trained ones (Word2Vec vectors, k-means centres).

Each function takes the session and the folder holding the tables.  The
``*_SQL`` constants state the deterministic results in DuckDB SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.operators import text as tx
from tessera.sources.storage import materialize, run_dir, write_table
from tessera.sources.tables import read_table

MIN_COUNT = 5
DIM = 100
K = 100
KMEANS_ITER = 25
TOP_WORDS = 5
MEMBERS = 25
STAND_IN_CENTERS = cl.formula_centers(20, tx.FORMULA_DIM)
# Word2Vec replicas: one per this many token occurrences (MLlib averages them).
TOKENS_PER_W2V_PARTITION = 20_000_000


def tokens(spark: SparkSession, root: str) -> DataFrame:
    return tx.tokenize_lines(read_table(spark, root, "headline_lines"))


def occurrences(spark: SparkSession, root: str) -> DataFrame:
    return tx.explode_tokens(tokens(spark, root))


def titles(tok: DataFrame) -> DataFrame:
    return tok.select("line_no", F.array_join("tokens", " ").alias("title"))


# ---------------------------------------------------------------- tokens

def tokenize_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Each headline split into words at single spaces."""
    return tokens(spark, root)


def explode_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence with its position."""
    return occurrences(spark, root)


def headline_vocabulary(spark: SparkSession, root: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Words occurring at least ``min_count`` times."""
    return tx.vocabulary(occurrences(spark, root), min_count)


def approx_token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Tokens making up at least 1/1000 of all token occurrences, with counts."""
    return tx.frequent_tokens(occurrences(spark, root), 0.001)


# ---------------------------------------------------------------- stand-in model

def stand_in_vectors(spark: SparkSession, root: str) -> DataFrame:
    return tx.formula_vectors(headline_vocabulary(spark, root))


def lookup_word_vectors_formula(spark: SparkSession, root: str) -> DataFrame:
    """Each token occurrence with its stand-in vector (zeros when unknown)."""
    return tx.lookup_word_vectors(occurrences(spark, root), stand_in_vectors(spark, root),
                                  tx.FORMULA_DIM)


def mean_pool_formula(spark: SparkSession, root: str) -> DataFrame:
    """Each headline's mean stand-in word vector."""
    return tx.mean_pool(tokens(spark, root), stand_in_vectors(spark, root), tx.FORMULA_DIM)


def assign_clusters_formula(spark: SparkSession, root: str) -> DataFrame:
    """Nearest stand-in centre of each headline vector."""
    return cl.assign_clusters(mean_pool_formula(spark, root), STAND_IN_CENTERS)


def clustering_cost_formula(spark: SparkSession, root: str) -> DataFrame:
    """Sum of squared distances to the nearest stand-in centre."""
    return cl.clustering_cost(assign_clusters_formula(spark, root))


def nearest_words_formula(spark: SparkSession, root: str) -> DataFrame:
    """The five vocabulary words closest by cosine to each stand-in centre."""
    return cl.nearest_words(stand_in_vectors(spark, root), STAND_IN_CENTERS, TOP_WORDS)


def topic_labels_formula(spark: SparkSession, root: str) -> DataFrame:
    """Each stand-in cluster's five nearest words joined by spaces."""
    return cl.topic_labels(nearest_words_formula(spark, root), len(STAND_IN_CENTERS))


def cluster_members_formula(spark: SparkSession, root: str) -> DataFrame:
    """Up to 25 member headlines per stand-in cluster, smallest line numbers first."""
    tok = tokens(spark, root)
    assigned = cl.assign_clusters(
        tx.mean_pool(tok, stand_in_vectors(spark, root), tx.FORMULA_DIM), STAND_IN_CENTERS)
    return cl.cluster_members(assigned, titles(tok), MEMBERS)


def infer_with(new_tokens: DataFrame, vectors: DataFrame, dim: int, centers,
               topics: DataFrame) -> DataFrame:
    """Tokenised queries -> pooled vectors -> nearest centre -> topic label."""
    pooled = tx.mean_pool(new_tokens, vectors, dim, key="query_id")
    assigned = cl.assign_clusters(pooled, centers, key="query_id")
    return cl.attach_topics(assigned, topics).select("query_id", "cluster_id", "topic")


def new_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tx.tokenize_lines(read_table(spark, root, "new_headlines"), "text", "query_id")


def infer_topics_formula(spark: SparkSession, root: str) -> DataFrame:
    """Topic of each unseen headline under the stand-in model."""
    return infer_with(new_tokens(spark, root), stand_in_vectors(spark, root), tx.FORMULA_DIM,
                      STAND_IN_CENTERS, topic_labels_formula(spark, root))


def kmeans_fixed_start(spark: SparkSession, root: str, max_iter: int = KMEANS_ITER,
                       out_dir: str | None = None) -> DataFrame:
    """Lloyd iterations from the stand-in centres over the stand-in headline vectors."""
    out = out_dir or run_dir(spark, "kmeans_fixed_start")
    points = materialize(mean_pool_formula(spark, root), f"{out}/points")
    centers, members = cl.lloyd_from(points, STAND_IN_CENTERS, max_iter)
    rows = [(i, c, int(members.get(i, 0))) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>, members long")


# ---------------------------------------------------------------- trained model

def train_word_vectors(spark: SparkSession, root: str, out: str, dim: int = DIM,
                       min_count: int = MIN_COUNT, seed: int = 42) -> DataFrame:
    """Fit Word2Vec on whole headlines and store ``(word, vector)``."""
    tok = materialize(tokens(spark, root), f"{out}/tokens")
    total = tok.agg(F.sum(F.size("tokens"))).first()[0] or 0
    partitions = max(1, math.ceil(total / TOKENS_PER_W2V_PARTITION))
    model = tx.fit_word2vec(tok, dim=dim, min_count=min_count, seed=seed, partitions=partitions)
    write_table(tx.word_vector_table(model), f"{out}/word_vectors")
    return spark.read.parquet(f"{out}/word_vectors")


def fit_word2vec(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn 100-wide skip-gram word vectors and store them."""
    return train_word_vectors(spark, root, out_dir or run_dir(spark, "fit_word2vec"))


def train_headline_vectors(spark: SparkSession, root: str, out: str, dim: int = DIM,
                           min_count: int = MIN_COUNT, seed: int = 42) -> DataFrame:
    vectors = train_word_vectors(spark, root, out, dim, min_count, seed)
    tok = spark.read.parquet(f"{out}/tokens")
    return materialize(tx.mean_pool(tok, vectors, dim), f"{out}/headline_vectors")


def headline_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each headline's mean trained word vector."""
    return train_headline_vectors(spark, root, out_dir or run_dir(spark, "headline_vectors"))


def train_centers(spark: SparkSession, root: str, out: str, k: int = K,
                  max_iter: int = KMEANS_ITER, dim: int = DIM, min_count: int = MIN_COUNT,
                  seed: int = 42):
    points = train_headline_vectors(spark, root, out, dim, min_count, seed)
    model = cl.fit_kmeans(points, k, max_iter, seed)
    table = cl.center_table(spark, model)
    write_table(table.coalesce(1), f"{out}/centers")
    centers = [list(c) for c in model.clusterCenters()]
    return points, centers, spark.read.parquet(f"{out}/centers")


def fit_kmeans(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cluster the headline vectors into at most 100 groups and store the centres."""
    _, _, table = train_centers(spark, root, out_dir or run_dir(spark, "fit_kmeans"))
    return table


def clustering_cost(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Squared error of the final trained centres over all headline vectors."""
    points, centers, _ = train_centers(spark, root, out_dir or run_dir(spark, "clustering_cost"))
    return cl.clustering_cost(cl.assign_clusters(points, centers))


def train_topics(spark: SparkSession, root: str, out: str, k: int = K,
                 max_iter: int = KMEANS_ITER, dim: int = DIM, min_count: int = MIN_COUNT,
                 top_words: int = TOP_WORDS, seed: int = 42):
    points, centers, _ = train_centers(spark, root, out, k, max_iter, dim, min_count, seed)
    vectors = spark.read.parquet(f"{out}/word_vectors")
    topics = materialize(cl.topic_labels(cl.nearest_words(vectors, centers, top_words)),
                         f"{out}/topics")
    return points, centers, vectors, topics


def infer_topics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Topic of each unseen headline under the trained model."""
    out = out_dir or run_dir(spark, "infer_topics")
    _, centers, vectors, topics = train_topics(spark, root, out)
    return infer_with(new_tokens(spark, root), vectors, DIM, centers, topics)


def headline_topics_run(spark: SparkSession, root: str, out_dir: str | None = None,
                        k: int = K, max_iter: int = KMEANS_ITER, dim: int = DIM,
                        min_count: int = MIN_COUNT, top_words: int = TOP_WORDS,
                        members: int = MEMBERS, seed: int = 42) -> DataFrame:
    """The whole topic job: one row per headline with its cluster and topic.

    Writes under the run folder: the tokens, the word vectors, the headline
    vectors, the centres, the topic labels, every headline's assignment, the
    clustering cost and up to ``members`` member titles per cluster.
    """
    out = out_dir or run_dir(spark, "headline_topics_run")
    points, centers, _, topics = train_topics(spark, root, out, k, max_iter, dim, min_count,
                                              top_words, seed)
    assigned = materialize(cl.assign_clusters(points, centers), f"{out}/assignments")
    write_table(cl.clustering_cost(assigned).coalesce(1), f"{out}/cost")
    tok = spark.read.parquet(f"{out}/tokens")
    write_table(cl.cluster_members(assigned, titles(tok), members), f"{out}/members")
    return (assigned.join(titles(tok), "line_no", "inner")
            .join(topics, "cluster_id", "left")
            .select("line_no", "title", "cluster_id", "topic"))


def label_headlines(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """Topic of each tokenised headline by the model that ``headline_topics_run`` stored under ``path``.

    ``words`` and ``known_words`` count the tokens and those the model has a
    vector for.  Nothing is trained, and a null text gives nulls.
    """
    vectors = spark.read.parquet(f"{path}/word_vectors")
    centers = [r.center for r in spark.read.parquet(f"{path}/centers").orderBy("cluster_id").collect()]  # k rows
    found = infer_with(new, vectors, len(centers[0]), centers, spark.read.parquet(f"{path}/topics"))
    known = tx.explode_tokens(new, "query_id").join(
        vectors.select(F.col("word").alias("token")), "token", "left_semi").groupBy("query_id").agg(
        F.count("*").cast("int").alias("known"))
    words = F.when(F.col("tokens").isNotNull(), F.size("tokens"))
    return new.join(known, "query_id", "left").select(
        "query_id", words.alias("words"),
        F.when(F.col("tokens").isNotNull(), F.coalesce("known", F.lit(0))).alias("known_words")).join(found, "query_id")


def label_headlines_from_saved_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Topics of unseen headlines by a stored model, with how many of their words it knows."""
    path = out_dir or run_dir(spark, "label_headlines")
    headline_topics_run(spark, root, path)
    return label_headlines(spark, path, new_tokens(spark, root))


# ---------------------------------------------------------------- expected results in SQL

_POW11 = ", ".join(str(11 ** j) for j in range(8))

TOKENS_CTE = """
tokens AS (
  SELECT line_no, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM headline_lines
),
occ AS (
  SELECT line_no, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS token
  FROM tokens, LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS i)
),
vocab AS (SELECT token AS word, count(*) AS occurrences FROM occ GROUP BY token HAVING count(*) >= 5),
wv AS (
  SELECT word, [((h // p) % 11 - 5) / 4.0 for p in [__POW11__]] AS vector
  FROM (SELECT word, ('0x' || substr(md5('w2v:' || word), 1, 8))::BIGINT AS h FROM vocab)
),
looked AS (
  SELECT o.line_no, o.pos, o.token, coalesce(w.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS vector
  FROM occ o LEFT JOIN wv w ON w.word = o.token
),
pooled AS (
  SELECT t.line_no, CASE WHEN count(l.pos) = 0 THEN [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
         ELSE [__POOLED__] END AS vector
  FROM tokens t LEFT JOIN looked l ON l.line_no = t.line_no GROUP BY t.line_no
)""".replace("__POW11__", _POW11).replace(
    "__POOLED__", ", ".join(f"sum(l.vector[{j}]) / count(l.pos)" for j in range(1, 9)))

_CENTERS_VALUES = ", ".join(f"({c}, {list(v)})" for c, v in enumerate(STAND_IN_CENTERS))

CENTERS_CTE = f"""
centers AS (SELECT * FROM (VALUES {_CENTERS_VALUES}) t(cluster_id, center)),
dists AS (
  SELECT p.line_no, c.cluster_id,
         list_sum([(p.vector[j] - c.center[j]) ^ 2 for j in range(1, 9)]) AS distance_sq
  FROM pooled p, centers c
),
assigned AS (
  SELECT line_no, arg_min(cluster_id, (round(distance_sq, 9), cluster_id)) AS cluster_id,
         arg_min(distance_sq, (round(distance_sq, 9), cluster_id)) AS distance_sq
  FROM dists GROUP BY line_no
),
sims AS (
  SELECT c.cluster_id, w.word,
         CASE WHEN list_sum([x * x for x in w.vector]) = 0 THEN 0.0
              ELSE list_sum([w.vector[j] * c.center[j] for j in range(1, 9)])
                   / (sqrt(list_sum([x * x for x in w.vector])) * sqrt(list_sum([x * x for x in c.center])))
         END AS similarity
  FROM wv w, centers c
),
nearest AS (
  SELECT * FROM (
    SELECT cluster_id, CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY similarity DESC, word) AS INTEGER) AS rank,
           word, similarity FROM sims) WHERE rank <= 5
),
topics AS (SELECT cluster_id, string_agg(word, ' ' ORDER BY rank) AS topic FROM nearest GROUP BY cluster_id)"""

TOKENIZE_HEADLINES_SQL = f"WITH {TOKENS_CTE} SELECT line_no, tokens FROM tokens"
EXPLODE_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT line_no, pos, token FROM occ"
HEADLINE_VOCABULARY_SQL = f"WITH {TOKENS_CTE} SELECT word, occurrences FROM vocab"
LOOKUP_WORD_VECTORS_FORMULA_SQL = f"WITH {TOKENS_CTE} SELECT line_no, pos, token, vector FROM looked"
MEAN_POOL_FORMULA_SQL = f"WITH {TOKENS_CTE} SELECT line_no, vector FROM pooled"
ASSIGN_CLUSTERS_FORMULA_SQL = f"WITH {TOKENS_CTE}, {CENTERS_CTE} SELECT line_no, cluster_id, distance_sq FROM assigned"
CLUSTERING_COST_FORMULA_SQL = f"""WITH {TOKENS_CTE}, {CENTERS_CTE}
SELECT count(*) AS points, coalesce(sum(distance_sq), 0.0) AS cost FROM assigned"""
NEAREST_WORDS_FORMULA_SQL = f"WITH {TOKENS_CTE}, {CENTERS_CTE} SELECT cluster_id, rank, word, similarity FROM nearest"
TOPIC_LABELS_FORMULA_SQL = f"WITH {TOKENS_CTE}, {CENTERS_CTE} SELECT cluster_id, topic FROM topics"
CLUSTER_MEMBERS_FORMULA_SQL = f"""WITH {TOKENS_CTE}, {CENTERS_CTE}
SELECT * FROM (
  SELECT a.cluster_id, CAST(row_number() OVER (PARTITION BY a.cluster_id ORDER BY a.line_no) AS INTEGER) AS rank,
         a.line_no, array_to_string(t.tokens, ' ') AS title
  FROM assigned a JOIN tokens t ON t.line_no = a.line_no) WHERE rank <= 25"""
APPROX_TOKEN_FREQUENCIES_SQL = f"""WITH {TOKENS_CTE}
SELECT token, count(*) AS count_estimate FROM occ GROUP BY token
HAVING count(*) >= (SELECT count(*) FROM occ) * 0.001"""

INFER_TOPICS_FORMULA_SQL = f"""WITH {TOKENS_CTE}, {CENTERS_CTE},
qtokens AS (
  SELECT query_id, CASE WHEN text IS NULL THEN NULL
                        WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
  FROM new_headlines
),
qocc AS (
  SELECT query_id, tokens[i] AS token
  FROM qtokens, LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS i) WHERE tokens IS NOT NULL
),
qlooked AS (
  SELECT o.query_id, coalesce(w.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS vector
  FROM qocc o LEFT JOIN wv w ON w.word = o.token
),
qpooled AS (
  SELECT t.query_id, CASE WHEN count(l.query_id) = 0 THEN [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
         ELSE [{", ".join(f"sum(l.vector[{j}]) / count(l.query_id)" for j in range(1, 9))}] END AS vector
  FROM qtokens t LEFT JOIN qlooked l ON l.query_id = t.query_id
  WHERE t.tokens IS NOT NULL GROUP BY t.query_id
),
qassigned AS (
  SELECT p.query_id, arg_min(c.cluster_id,
           (round(list_sum([(p.vector[j] - c.center[j]) ^ 2 for j in range(1, 9)]), 9), c.cluster_id)) AS cluster_id
  FROM qpooled p, centers c GROUP BY p.query_id
)
SELECT q.query_id, a.cluster_id, t.topic
FROM new_headlines q LEFT JOIN qassigned a ON a.query_id = q.query_id
LEFT JOIN topics t ON t.cluster_id = a.cluster_id"""
