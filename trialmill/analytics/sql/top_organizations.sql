SELECT * FROM {{organization_ranking: 1}}
