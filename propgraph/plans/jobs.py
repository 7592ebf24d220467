"""Registry of batch jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from propgraph.plans import (
    bulk_import,
    change_feeds,
    collaboration,
    deliveries,
    enrichment,
    estimates,
    exports,
    movie_graph,
    movie_reports,
    predictions,
    quality,
    refresh,
    trade_analytics,
    trade_graph,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        movie_graph.movie_graph_store,
        movie_graph.nodes_movie,
        movie_graph.nodes_genre,
        movie_graph.nodes_person,
        movie_graph.rels_in_genre,
        movie_graph.rels_acted_in,
        movie_graph.rels_crew,
        movie_graph.movie_graph_node_scan,
        movie_graph.movie_graph_relationship_scan,
        movie_graph.movie_graph_properties,
        movie_graph.id_collision_report,
        movie_graph.misattached_relationship_report,
        movie_graph.collision_free_ids,
        refresh.movie_graph_refresh,
        enrichment.rels_title_type,
        enrichment.decode_role_lists,
        enrichment.rels_known_for,
        enrichment.stable_relationship_ids,
        enrichment.person_label_sets,
        enrichment.merge_duplicate_persons,
        quality.infer_column_types,
        quality.raw_column_profile,
        quality.malformed_cell_report,
        quality.missing_endpoint_report,
        deliveries.tsv_scan,
        deliveries.tsv_strict_load,
        deliveries.title_delivery_diff,
        deliveries.title_delta_export,
        change_feeds.ratings_upsert,
        change_feeds.credits_merge,
        change_feeds.relationship_delta_export,
        change_feeds.rating_history,
        trade_graph.label_combinations,
        trade_graph.relationship_type_schema,
        trade_graph.scan_exact_labels,
        trade_graph.scan_relationship_triplets,
        trade_graph.dedupe_nodes,
        trade_graph.drop_dangling_relationships,
        trade_graph.array_delimiter_report,
        trade_graph.merge_parallel_relationships,
        trade_graph.dense_node_ids,
        trade_graph.match_graph_pattern,
        trade_graph.relationship_load_batches,
        exports.export_nodes_csv,
        exports.export_relationships_csv,
        exports.export_manifest,
        exports.export_round_trip,
        exports.export_acted_in_csv,
        exports.graph_sample,
        exports.genre_subgraph_export,
        bulk_import.bulk_read_nodes,
        bulk_import.bulk_read_relationships,
        bulk_import.bulk_import_dry_run,
        bulk_import.bulk_import_load,
        movie_reports.multi_type_credits,
        movie_reports.person_careers,
        movie_reports.genre_decade_ratings,
        movie_reports.top_movies_per_genre,
        movie_reports.genre_cooccurrence,
        movie_reports.degree_distribution,
        collaboration.costar_pairs,
        collaboration.director_top_actors,
        collaboration.similar_movies_by_people,
        collaboration.costar_suggestions,
        collaboration.connected_components,
        collaboration.costar_distance,
        collaboration.modularity_communities,
        trade_analytics.pagerank,
        trade_analytics.label_propagation,
        trade_analytics.core_numbers,
        trade_analytics.triangle_counts,
        trade_analytics.strongly_connected_components,
        trade_analytics.cheapest_paths,
        trade_analytics.ownership_closure,
        trade_analytics.approx_neighbourhood_size,
        trade_analytics.approx_betweenness,
        estimates.approx_people_per_genre,
        estimates.approx_degree_quantiles,
        estimates.approx_supernodes,
        predictions.predict_movie_rating,
        predictions.predict_missing_genre,
        predictions.predict_links,
        predictions.cluster_people_by_genre,
        predictions.node_embeddings,
        predictions.match_persons_fuzzy,
    )
}
