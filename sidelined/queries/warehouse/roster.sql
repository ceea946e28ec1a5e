-- Every name and team under which the game has listed each code.
SELECT DISTINCT first_name, second_name, web_name, team, code FROM gameweeks WHERE code IS NOT NULL
