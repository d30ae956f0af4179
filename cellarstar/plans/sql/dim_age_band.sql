SELECT * FROM (VALUES (1, 0, 12, 'Niño'), (2, 13, 19, 'Adolescente'), (3, 20, 39, 'Adulto joven'),
                      (4, 40, 65, 'Adulto'), (5, 66, 66, 'consumidores de 66'),
                      (6, 67, 120, 'Adultos mayores')) AS t(age_band_key, age_from, age_to, label)
