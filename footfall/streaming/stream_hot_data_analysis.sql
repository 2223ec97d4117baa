-- include: plans/hot_data/hot_data_analysis.sql
