SELECT trial.version, now.band AS band_before, trial.band AS band_after, count(*) AS pairs,
       CAST(sum(trial.score - now.score) AS DOUBLE) / nullif(count(trial.score), 0) AS mean_shift
FROM banded_pairs trial JOIN scored_pairs now USING (record_a, record_b)
WHERE trial.version <> 'v1'
GROUP BY 1, 2, 3
