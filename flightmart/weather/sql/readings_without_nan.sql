if(isnan(temperature_2m), NULL, temperature_2m) AS temperature_2m,
if(isnan(precipitation), NULL, precipitation) AS precipitation,
if(isnan(windspeed_10m), NULL, windspeed_10m) AS windspeed_10m,
if(isnan(weathercode), NULL, weathercode) AS weathercode
