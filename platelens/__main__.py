"""Run one job over a folder of tables from the command line.

    python -m platelens nutrient_profile /data/food --out /data/served/profile
    spark-submit --py-files platelens.zip -m platelens top_rated_places /data/food --show 20

The job's result is written as Parquet to ``--out`` (the write fails if the
target exists unless ``--mode`` says otherwise) or shown with ``--show``.
Session settings come from ``spark-submit`` / ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platelens.plans import insights, nutrients, photos, places, recipes, requests, serving, series, vocab
from platelens.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "vocabulary": vocab.build_vocabulary,
    "label_shadowing": vocab.build_label_shadowing,
    "untagged_rows_share": vocab.build_untagged_rows_share,
    "clean_nutrients": nutrients.clean_nutrient_rows,
    "nutrient_profile": nutrients.build_nutrient_profile,
    "nutrient_rows_audit": nutrients.audit_nutrient_rows,
    "nutrient_rows_rejects": nutrients.reject_nutrient_rows,
    "nutrient_duplicate_ids": nutrients.nutrient_duplicate_ids,
    "calorie_bands": nutrients.calorie_bands,
    "calorie_quantiles": nutrients.calorie_quantiles,
    "top_rated_places": places.build_top_rated_places,
    "top_rated_places_literal": places.build_top_rated_places_literal,
    "open_top_rated_places": places.build_open_top_rated_places,
    "best_places_per_city": places.best_places_per_city,
    "label_max_stars": places.label_max_stars,
    "label_price_mix": places.label_price_mix,
    "business_lines_audit": places.audit_business_lines,
    "business_duplicates": places.business_duplicates,
    "map_markers": places.build_map_markers,
    "places_per_label_lists": places.build_places_per_label_lists,
    "recipe_cards": recipes.build_recipe_cards,
    "recipe_cards_literal": recipes.build_recipe_cards_literal,
    "crawl_latest_pages": recipes.build_crawl_latest_pages,
    "link_rejection_counts": recipes.build_link_rejection_counts,
    "card_shortfall": recipes.build_card_shortfall,
    "crawl_reachability": recipes.build_crawl_reachability,
    "photo_insights": insights.build_photo_insights,
    "photo_insights_literal": insights.build_photo_insights_literal,
    "photo_insights_json": insights.build_photo_insights_json,
    "label_coverage_gaps": insights.label_coverage_gaps,
    "label_source_counts": insights.label_source_counts,
    "entity_vocabulary_misses": insights.entity_vocabulary_misses,
    "metric_series": series.build_metric_series,
    "share_of_total": series.build_share_of_total,
    "serving_tables": serving.build_serving_tables,
    "photo_ingest": photos.build_photo_ingest,
    "photo_content_audit": photos.build_photo_content_audit,
    "photo_duplicates": photos.build_photo_duplicates,
    "request_replays": requests.request_replays,
    "failed_annotation_hourly": requests.failed_annotation_hourly,
    "device_request_counts": requests.device_request_counts,
    "top_labels_daily": requests.top_labels_daily,
    "late_arrival_report": requests.late_arrival_report,
    "photo_insights_stream": streams.run_photo_insights_stream,
    "request_dedupe_stream": streams.run_request_dedupe_stream,
    "request_label_hourly_stream": streams.run_request_label_hourly_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="platelens", description="Run one platelens job over a table folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"platelens {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
