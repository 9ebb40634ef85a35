SELECT *, 'Sec ' || section || ' / Div ' || division || ' - ' || name AS label FROM industry_divisions
