lambda x: if(abs(x - trunc(x)) = 0.5, 2 * round(x / 2), round(x)) + 0.0
