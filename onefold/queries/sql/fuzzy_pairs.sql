SELECT * FROM candidate_pairs WHERE tier = 'T2'
