SELECT id, city_id, type_id FROM flats WHERE type_id = 'F8EM'
