SELECT printf('%02d', unnest(range(1, 96) || range(971, 975))) AS territory
