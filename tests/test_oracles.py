"""Deterministic jobs against their expected results in DuckDB SQL, on small and odd tables."""

import pytest

from tessera.plans import delay, matrix, recommendation, streams, topics
from tests.compare import duck, rows_match

CASES = {
    "ingest_ratings": (recommendation.ingest_ratings, recommendation.INGEST_RATINGS_SQL),
    "ingest_catalog": (recommendation.ingest_catalog, recommendation.INGEST_CATALOG_SQL),
    "split_by_timestamp": (recommendation.split_by_timestamp,
                           recommendation.SPLIT_BY_TIMESTAMP_SQL),
    "split_counts": (recommendation.split_counts, recommendation.SPLIT_COUNTS_SQL),
    "rating_matrix_stats": (recommendation.rating_matrix_stats,
                            recommendation.RATING_MATRIX_STATS_SQL),
    "mean_baseline": (recommendation.mean_baseline, recommendation.MEAN_BASELINE_SQL),
    "distinct_genres": (recommendation.distinct_genres, recommendation.DISTINCT_GENRES_SQL),
    "genre_match_counts": (recommendation.genre_match_counts,
                           recommendation.GENRE_MATCH_COUNTS_SQL),
    "user_history": (recommendation.user_history, recommendation.USER_HISTORY_SQL),
    "score_pairs_formula": (recommendation.score_pairs_formula,
                            recommendation.SCORE_PAIRS_FORMULA_SQL),
    "join_predictions_formula": (recommendation.join_predictions_formula,
                                 recommendation.JOIN_PREDICTIONS_FORMULA_SQL),
    "rmse_formula": (recommendation.rmse_formula, recommendation.RMSE_FORMULA_SQL),
    "baseline_improvement_formula": (recommendation.baseline_improvement_formula,
                                     recommendation.BASELINE_IMPROVEMENT_FORMULA_SQL),
    "recommend_formula": (recommendation.recommend_formula, recommendation.RECOMMEND_FORMULA_SQL),
    "recommend_all_users_formula": (recommendation.recommend_all_users_formula,
                                    recommendation.RECOMMEND_ALL_USERS_FORMULA_SQL),
    "upsert_latest_ratings": (recommendation.upsert_latest_ratings,
                              recommendation.UPSERT_LATEST_RATINGS_SQL),
    "ingest_flights": (delay.ingest_flights, delay.INGEST_FLIGHTS_SQL),
    "flight_ingest_report": (delay.flight_ingest_report, delay.FLIGHT_INGEST_REPORT_SQL),
    "flight_report_by_file": (delay.flight_report_by_file, delay.FLIGHT_REPORT_BY_FILE_SQL),
    "flight_bad_line_reasons": (delay.flight_bad_line_reasons, delay.FLIGHT_BAD_LINE_REASONS_SQL),
    "rating_arrival_lag": (recommendation.rating_arrival_lag, recommendation.RATING_ARRIVAL_LAG_SQL),
    "delay_label": (delay.delay_label, delay.DELAY_LABEL_SQL),
    "category_dictionary": (delay.category_dictionary, delay.CATEGORY_DICTIONARY_SQL),
    "encode_categories": (delay.encode_categories, delay.ENCODE_CATEGORIES_SQL),
    "categorical_arities": (delay.categorical_arities, delay.CATEGORICAL_ARITIES_SQL),
    "flight_features": (delay.flight_features, delay.FLIGHT_FEATURES_SQL),
    "downsample_on_time": (delay.downsample_on_time, delay.DOWNSAMPLE_ON_TIME_SQL),
    "train_test_split_flights": (delay.train_test_split_flights,
                                 delay.TRAIN_TEST_SPLIT_FLIGHTS_SQL),
    "rule_error_rate": (delay.rule_error_rate, delay.RULE_ERROR_RATE_SQL),
    "tokenize_headlines": (topics.tokenize_headlines, topics.TOKENIZE_HEADLINES_SQL),
    "explode_tokens": (topics.explode_tokens, topics.EXPLODE_TOKENS_SQL),
    "headline_vocabulary": (topics.headline_vocabulary, topics.HEADLINE_VOCABULARY_SQL),
    "approx_token_frequencies": (topics.approx_token_frequencies,
                                 topics.APPROX_TOKEN_FREQUENCIES_SQL),
    "lookup_word_vectors_formula": (topics.lookup_word_vectors_formula,
                                    topics.LOOKUP_WORD_VECTORS_FORMULA_SQL),
    "mean_pool_formula": (topics.mean_pool_formula, topics.MEAN_POOL_FORMULA_SQL),
    "assign_clusters_formula": (topics.assign_clusters_formula,
                                topics.ASSIGN_CLUSTERS_FORMULA_SQL),
    "clustering_cost_formula": (topics.clustering_cost_formula,
                                topics.CLUSTERING_COST_FORMULA_SQL),
    "nearest_words_formula": (topics.nearest_words_formula, topics.NEAREST_WORDS_FORMULA_SQL),
    "topic_labels_formula": (topics.topic_labels_formula, topics.TOPIC_LABELS_FORMULA_SQL),
    "cluster_members_formula": (topics.cluster_members_formula,
                                topics.CLUSTER_MEMBERS_FORMULA_SQL),
    "infer_topics_formula": (topics.infer_topics_formula, topics.INFER_TOPICS_FORMULA_SQL),
    "matrix_with_bias": (matrix.matrix_with_bias, matrix.MATRIX_WITH_BIAS_SQL),
    "validate_matrix": (matrix.validate_matrix, matrix.VALIDATE_MATRIX_SQL),
    "gram_matrix": (matrix.gram_matrix, matrix.GRAM_MATRIX_SQL),
    "cross_moments": (matrix.cross_moments, matrix.CROSS_MOMENTS_SQL),
    "stream_ingest_ratings": (streams.stream_ingest_ratings, recommendation.INGEST_RATINGS_SQL),
    "stream_ingest_flights": (streams.stream_ingest_flights, delay.INGEST_FLIGHTS_SQL),
    "stream_flight_report_by_file": (streams.stream_flight_report_by_file,
                                     delay.FLIGHT_REPORT_BY_FILE_SQL),
    "stream_item_rating_totals": (streams.stream_item_rating_totals,
                                  streams.ITEM_RATING_TOTALS_SQL),
    "stream_daily_rating_counts": (streams.stream_daily_rating_counts,
                                   streams.DAILY_RATING_COUNTS_SQL),
    "stream_infer_topics_formula": (streams.stream_infer_topics_formula,
                                    topics.INFER_TOPICS_FORMULA_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    job, sql = CASES[name]
    ok, why = rows_match(job(spark, root), duck(root), sql)
    assert ok, f"{name} on {folder}: {why}"
