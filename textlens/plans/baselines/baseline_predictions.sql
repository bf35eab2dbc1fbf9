-- uses: baseline_rules, baseline_additive, baseline_hybrid
SELECT 'constant' AS run, pk_id, category, 'RL' AS predicted FROM baseline_rules
UNION ALL SELECT 'additive', pk_id, category, predicted FROM baseline_additive
UNION ALL SELECT 'rules', pk_id, category, predicted FROM baseline_rules
UNION ALL SELECT 'hybrid', pk_id, category, predicted FROM baseline_hybrid
