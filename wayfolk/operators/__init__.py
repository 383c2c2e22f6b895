"""Transformations for the analysis pipeline. They take DataFrames and return DataFrames or small fitted models.

Building blocks: joins, hot_keys, ordering, incremental, sketches
Logs: feed, quality, activity, trips, extract
Geospatial: distances, geofences, hotels
Users: metrics, profiles, features, snapshots, scaling, correlation
Segments: points, kmeans, segments, segment_checks, segment_naming, live_segments, classifier
Tribes: tribes, tribe_reports, engagement, trials
Perks: perk_sheet, perk_offers, redemption

The two ``*_tasks`` modules are the only Python code in this package that runs on executors.
"""
