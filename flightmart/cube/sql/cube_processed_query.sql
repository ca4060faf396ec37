-- The processed cube must answer exactly as the facts do.
${cube_ad_hoc_query}
