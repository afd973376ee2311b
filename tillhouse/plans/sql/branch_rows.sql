SELECT id, branch, city_id FROM nds_branch
