-- One row per stored parameter set and rule it breaks; a NULL checked value breaks its rule.
SELECT scenario_id, rule
FROM (
  SELECT s.scenario_id, 'fee_range' AS rule, coalesce(s.fee_basis_points BETWEEN 0 AND 100, false) AS ok
  FROM strategy_scenarios AS s
  UNION ALL
  SELECT s.scenario_id, 'decimals_range', coalesce(s.report_decimals BETWEEN 2 AND 8, false)
  FROM strategy_scenarios AS s
  UNION ALL
  SELECT s.scenario_id, 'loss_metric_known',
         coalesce(s.loss_metric IN ('maximum_drawdown', 'maximum_loss_from_start', 'worst_single_day_return'), false)
  FROM strategy_scenarios AS s
  UNION ALL
  SELECT s.scenario_id, 'symbol_known',
         s.symbol IS NULL OR EXISTS (SELECT 1 FROM trading_pairs AS p WHERE p.symbol = s.symbol)
  FROM strategy_scenarios AS s
)
WHERE NOT ok
