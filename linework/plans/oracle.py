"""Expected-result SQL for the queries whose result SQL can state exactly.

The SQL (DuckDB dialect, over the raw tables registered as views under their own names) lives
beside each family's queries in ``text_sql``, ``graph_sql`` and ``matrix_sql``; this module
maps query names to it. Streaming and incremental queries end in the same tables as their
batch counterparts, so they share that SQL.
"""

from __future__ import annotations

from linework.plans import graph_sql as g
from linework.plans import matrix_sql as m
from linework.plans import text_sql as t


def oracle_queries() -> dict[str, str]:
    """Query name to expected-result SQL."""
    return {
        "word_count": t.WORD_COUNT_SQL,
        "tokenize": t.TOKENIZE_SQL,
        "read_lines": t.READ_LINES_SQL,
        "document_word_count": t.DOCUMENT_WORD_COUNT_SQL,
        "sum_by_key": t.SUM_BY_KEY_SQL,
        "word_count_by_file": t.WORD_COUNT_BY_FILE_SQL,
        "word_file_index": t.WORD_FILE_INDEX_SQL,
        "document_frequency": t.DOCUMENT_FREQUENCY_SQL,
        "top_words": t.TOP_WORDS_SQL,
        "daily_word_count": t.DAILY_WORD_COUNT_SQL,
        "word_count_latest_delivery": t.WORD_COUNT_LATEST_DELIVERY_SQL,
        "word_cooccurrence": t.WORD_COOCCURRENCE_SQL,
        "file_delivery_report": t.FILE_DELIVERY_REPORT_SQL,
        "line_quality_report": t.LINE_QUALITY_REPORT_SQL,
        "export_word_counts": t.EXPORT_WORD_COUNTS_SQL,
        "word_count_job": t.EXPORT_WORD_COUNTS_SQL,
        "streaming_word_count": t.WORD_COUNT_SQL,
        "incremental_word_count_merge": t.WORD_COUNT_SQL,
        "streaming_hourly_word_count": t.HOURLY_WORD_COUNT_SQL,
        "word_count_history": t.WORD_COUNT_HISTORY_SQL,
        "word_bigrams": t.WORD_BIGRAMS_SQL,
        "parse_friend_lists": g.PARSE_FRIEND_LISTS_SQL,
        "parse_follower_lists": g.PARSE_FOLLOWER_LISTS_SQL,
        "friend_edges": g.FRIEND_EDGES_SQL,
        "collect_followers": g.COLLECT_FOLLOWERS_SQL,
        "follower_counts": g.FOLLOWER_COUNTS_SQL,
        "top_followed": g.TOP_FOLLOWED_SQL,
        "follower_pairs": g.FOLLOWER_PAIRS_SQL,
        "collect_pair_friends": g.COLLECT_PAIR_FRIENDS_SQL,
        "common_friends": g.COMMON_FRIENDS_SQL,
        "common_friends_distinct": g.COMMON_FRIENDS_DISTINCT_SQL,
        "common_friend_counts": g.COMMON_FRIEND_COUNTS_SQL,
        "top_common_friend_pairs": g.TOP_COMMON_FRIEND_PAIRS_SQL,
        "friend_recommendations": g.FRIEND_RECOMMENDATIONS_SQL,
        "mutual_friendships": g.MUTUAL_FRIENDSHIPS_SQL,
        "friend_list_changes": g.FRIEND_LIST_CHANGES_SQL,
        "follower_export_differences": g.FOLLOWER_EXPORT_DIFFERENCES_SQL,
        "friend_triangles": g.FRIEND_TRIANGLES_SQL,
        "list_size_histogram": g.LIST_SIZE_HISTOGRAM_SQL,
        "pair_row_totals": g.PAIR_ROW_TOTALS_SQL,
        "current_friend_lists": g.CURRENT_FRIEND_LISTS_SQL,
        "current_common_friends": g.CURRENT_COMMON_FRIENDS_SQL,
        "bulk_buyer_common_parts": g.BULK_BUYER_COMMON_PARTS_SQL,
        "export_follower_lists": g.EXPORT_FOLLOWER_LISTS_SQL,
        "follower_lists_job": g.EXPORT_FOLLOWER_LISTS_SQL,
        "export_common_friends": g.EXPORT_COMMON_FRIENDS_SQL,
        "common_friends_job": g.EXPORT_COMMON_FRIENDS_SQL,
        "pair_friends_job": g.PAIR_FRIENDS_JOB_SQL,
        "parse_matrix_rows": m.PARSE_MATRIX_ROWS_SQL,
        "transpose": m.TRANSPOSE_SQL,
        "pack_rows": m.PACK_ROWS_SQL,
        "matrix_row_sums": m.MATRIX_ROW_SUMS_SQL,
        "matrix_column_sums": m.MATRIX_COLUMN_SUMS_SQL,
        "matrix_summary": m.MATRIX_SUMMARY_SQL,
        "multiply": m.MULTIPLY_SQL,
        "multiply_sparse": m.MULTIPLY_SPARSE_SQL,
        "row_dot_products": m.ROW_DOT_PRODUCTS_SQL,
        "cross_product": m.CROSS_PRODUCT_SQL,
        "row_recommendations": m.ROW_RECOMMENDATIONS_SQL,
        "supplier_size_product": m.SUPPLIER_SIZE_PRODUCT_SQL,
        "export_matrix_rows": m.EXPORT_MATRIX_ROWS_SQL,
        "transpose_matrix_job": m.TRANSPOSE_MATRIX_JOB_SQL,
        "multiply_transposed_job": m.MATRIX_PRODUCT_JOB_SQL,
        "matrix_product_job": m.MATRIX_PRODUCT_JOB_SQL,
    }
