SELECT area_id, key,
  max(value) FILTER (WHERE year = 2005) AS y2005,
  max(value) FILTER (WHERE year = 2006) AS y2006,
  max(value) FILTER (WHERE year = 2007) AS y2007,
  max(value) FILTER (WHERE year = 2008) AS y2008,
  max(value) FILTER (WHERE year = 2009) AS y2009,
  max(value) FILTER (WHERE year = 2010) AS y2010,
  max(value) FILTER (WHERE year = 2011) AS y2011,
  max(value) FILTER (WHERE year = 2012) AS y2012,
  max(value) FILTER (WHERE year = 2013) AS y2013,
  max(value) FILTER (WHERE year = 2014) AS y2014,
  max(value) FILTER (WHERE year = 2015) AS y2015,
  max(value) FILTER (WHERE year = 2016) AS y2016,
  max(value) FILTER (WHERE year = 2017) AS y2017
FROM trend GROUP BY area_id, key
