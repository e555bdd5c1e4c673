"""Command line for the file jobs: ``python -m linemill.plans.cli <job> <input> <output> ...``.

Every job reads a folder of text files (or a parquet line table), writes a new output folder
and exits with a non-zero status when anything fails, including an existing output.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from linemill.plans import graph, logs, orders, text, traffic
from linemill.session import build_session
from linemill.sources import files

JOBS = {
    "word-count": (text.run_word_count_job, ["input", "output"]),
    "term-file-count": (text.run_term_file_count_job, ["input", "output"]),
    "index-documents": (text.run_index_documents_job, ["input", "output"]),
    "search-documents": (text.run_document_search_job, ["index", "output"]),
    "inverted-index": (text.run_inverted_index_job, ["counts", "output"]),
    "card-suits": (text.run_card_suit_count_job, ["input", "output"]),
    "flow-totals": (traffic.run_flow_totals_job, ["input", "output"]),
    "flow-by-prefix": (traffic.run_flow_totals_by_prefix_job, ["input", "output"]),
    "flow-ranked": (traffic.run_flow_sorted_by_prefix_job, ["input", "output"]),
    "flow-top10": (traffic.run_flow_top10_job, ["input", "output"]),
    "flow-typed": (traffic.run_flow_typed_job, ["input", "output"]),
    "traffic-report": (traffic.run_traffic_report, ["input", "output_root"]),
    "order-lines": (orders.run_order_lines_by_price_job, ["input", "output"]),
    "order-merge-join": (orders.run_order_product_merge_job, ["input", "output"]),
    "order-lookup-join": (orders.run_order_product_lookup_job, ["orders", "catalog", "output"]),
    "friend-reverse-lists": (graph.run_reverse_lists_job, ["input", "output"]),
    "common-friends": (graph.run_common_friends_job, ["reversed", "output"]),
    "log-token-flags": (logs.run_log_token_flags_job, ["input", "output"]),
    "log-non200": (logs.run_log_non200_job, ["input", "output"]),
    "url-route": (logs.run_url_route_job, ["input", "output"]),
    "web-log-table": (logs.run_web_log_table_load_job, ["input", "table_folder"]),
    "video-table": (logs.run_video_table_load_job, ["input", "table_name"]),
    "video-clean": (logs.run_video_clean_job, ["input", "output"]),
    "pack-files": (files.pack_files, ["folder", "output"]),
    "decompress-files": (files.run_decompress_files, ["folder", "output"]),
    "compress-dataset": (files.compress_dataset, ["input", "output"]),
    "decompress-dataset": (files.decompress_dataset, ["input", "output"]),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linemill", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--strict", action="store_true", help="order-lookup-join, flow-typed: fail on the first unmatched or unusable line")
    parser.add_argument("--codec", default=None, help="log-non200, compress-dataset: compression codec")
    parser.add_argument("--search", action="append", help="search-documents: words that a document must hold; may be repeated")
    args = parser.parse_args(argv)
    func, names = JOBS[args.job]
    if len(args.paths) != len(names):
        parser.error(f"{args.job} takes {' '.join(names)}")
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(f"linemill-{args.job}")
    kwargs = {}
    if args.strict:
        kwargs["strict"] = True
    if args.codec:
        kwargs["codec"] = args.codec
    if args.search:
        kwargs["searches"] = args.search
    try:
        result = func(spark, *args.paths, **kwargs)
        if isinstance(result, dict):
            print(json.dumps({f"{k[0]}/{k[1]}" if isinstance(k, tuple) else k: v for k, v in result.items()}))
    except Exception as exc:
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
