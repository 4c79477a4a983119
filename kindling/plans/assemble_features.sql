SELECT row_id, label, [feature1, feature2, feature3, feature4] AS features FROM feature_rows
WHERE feature1 IS NOT NULL AND feature2 IS NOT NULL AND feature3 IS NOT NULL AND feature4 IS NOT NULL
