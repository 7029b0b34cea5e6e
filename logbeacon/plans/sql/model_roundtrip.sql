-- The newest usable saved model version, as it is saved and loaded back.
WITH usable AS (
  SELECT model_version FROM model_centres GROUP BY model_version
  HAVING count(*) = 3 AND count(DISTINCT cluster_id) = 3
     AND bool_and(coalesce(len(centre) = 3 AND len(feature_scale) = 3 AND len(feature_mean) = 3
         AND list_count(centre) = 3 AND list_count(feature_scale) = 3 AND list_count(feature_mean) = 3, false)))
SELECT model_version, cluster_id, centre, feature_scale, feature_mean, train_rows
FROM model_centres WHERE model_version = (SELECT max(model_version) FROM usable)
