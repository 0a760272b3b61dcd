"""The pipeline's tables, composed from the operators: flat (bronze), staging
(silver), histories, dimensions and facts (gold), quality rule sets, reports and
whole builds."""
