-- with: tall_cube
SELECT * FROM tall_cube WHERE period = '2025' AND version = 'FC_2025_06' AND measure = 'T&M Revenue'
