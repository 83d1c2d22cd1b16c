SELECT * FROM {{organization_ranking: greatest(links, 1)}}
