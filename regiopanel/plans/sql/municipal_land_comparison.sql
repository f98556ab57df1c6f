-- municipal_land_comparison: rows as computed from the typed tables (typed_tables.sql precedes this text).
, top_titles AS (
  SELECT regio FROM five_year WHERE jaar = (SELECT max(jaar) FROM municipal_population) AND bevolking_1_januari IS NOT NULL
  ORDER BY percentage_growth DESC NULLS LAST, regio_key LIMIT 5
), latest AS (
  SELECT * FROM municipal_land_use WHERE jaar = (SELECT max(jaar) FROM municipal_land_use)
), present AS (
  SELECT column_name FROM (
    SELECT 'totaal_verkeersterrein' AS column_name, count(totaal_verkeersterrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'spoorterrein' AS column_name, count(spoorterrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'wegverkeersterrein' AS column_name, count(wegverkeersterrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'vliegveld' AS column_name, count(vliegveld) AS n FROM municipal_land_use
  UNION ALL SELECT 'totaal_bebouwd_terrein' AS column_name, count(totaal_bebouwd_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'woonterrein' AS column_name, count(woonterrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca' AS column_name, count(terrein_voor_detailhandel_en_horeca) AS n FROM municipal_land_use
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen' AS column_name, count(terrein_voor_openbare_voorzieningen) AS n FROM municipal_land_use
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz' AS column_name, count(terrein_voor_sociaal_culturele_voorz) AS n FROM municipal_land_use
  UNION ALL SELECT 'bedrijventerrein' AS column_name, count(bedrijventerrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein' AS column_name, count(totaal_semi_bebouwd_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'stortplaats' AS column_name, count(stortplaats) AS n FROM municipal_land_use
  UNION ALL SELECT 'wrakkenopslagplaats' AS column_name, count(wrakkenopslagplaats) AS n FROM municipal_land_use
  UNION ALL SELECT 'begraafplaats' AS column_name, count(begraafplaats) AS n FROM municipal_land_use
  UNION ALL SELECT 'delfstofwinplaats' AS column_name, count(delfstofwinplaats) AS n FROM municipal_land_use
  UNION ALL SELECT 'bouwterrein' AS column_name, count(bouwterrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'semi_verhard_overig_terrein' AS column_name, count(semi_verhard_overig_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'totaal_recreatieterrein' AS column_name, count(totaal_recreatieterrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'park_en_plantsoen' AS column_name, count(park_en_plantsoen) AS n FROM municipal_land_use
  UNION ALL SELECT 'sportterrein' AS column_name, count(sportterrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'volkstuin' AS column_name, count(volkstuin) AS n FROM municipal_land_use
  UNION ALL SELECT 'dagrecreatief_terrein' AS column_name, count(dagrecreatief_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'verblijfsrecreatief_terrein' AS column_name, count(verblijfsrecreatief_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'totaal_agrarisch_terrein' AS column_name, count(totaal_agrarisch_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'terrein_voor_glastuinbouw' AS column_name, count(terrein_voor_glastuinbouw) AS n FROM municipal_land_use
  UNION ALL SELECT 'overig_agrarisch_terrein' AS column_name, count(overig_agrarisch_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein' AS column_name, count(totaal_bos_en_open_natuurlijk_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'bos' AS column_name, count(bos) AS n FROM municipal_land_use
  UNION ALL SELECT 'open_droog_natuurlijk_terrein' AS column_name, count(open_droog_natuurlijk_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'open_nat_natuurlijk_terrein' AS column_name, count(open_nat_natuurlijk_terrein) AS n FROM municipal_land_use
  UNION ALL SELECT 'totaal_binnenwater' AS column_name, count(totaal_binnenwater) AS n FROM municipal_land_use
  UNION ALL SELECT 'ijsselmeer_markermeer' AS column_name, count(ijsselmeer_markermeer) AS n FROM municipal_land_use
  UNION ALL SELECT 'afgesloten_zeearm' AS column_name, count(afgesloten_zeearm) AS n FROM municipal_land_use
  UNION ALL SELECT 'rijn_en_maas' AS column_name, count(rijn_en_maas) AS n FROM municipal_land_use
  UNION ALL SELECT 'randmeer' AS column_name, count(randmeer) AS n FROM municipal_land_use
  UNION ALL SELECT 'spaarbekken' AS column_name, count(spaarbekken) AS n FROM municipal_land_use
  UNION ALL SELECT 'recreatief_binnenwater' AS column_name, count(recreatief_binnenwater) AS n FROM municipal_land_use
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning' AS column_name, count(binnenwater_voor_delfstofwinning) AS n FROM municipal_land_use
  UNION ALL SELECT 'vloei_en_of_slibveld' AS column_name, count(vloei_en_of_slibveld) AS n FROM municipal_land_use
  UNION ALL SELECT 'overig_binnenwater' AS column_name, count(overig_binnenwater) AS n FROM municipal_land_use
  UNION ALL SELECT 'totaal_buitenwater' AS column_name, count(totaal_buitenwater) AS n FROM municipal_land_use
  UNION ALL SELECT 'waddenzee_eems_dollard' AS column_name, count(waddenzee_eems_dollard) AS n FROM municipal_land_use
  UNION ALL SELECT 'oosterschelde' AS column_name, count(oosterschelde) AS n FROM municipal_land_use
  UNION ALL SELECT 'westerschelde' AS column_name, count(westerschelde) AS n FROM municipal_land_use
  UNION ALL SELECT 'noordzee' AS column_name, count(noordzee) AS n FROM municipal_land_use
  ) WHERE n > 0
), long AS (
  SELECT regio_key, regio, jaar, 'main' AS level, 'totaal_verkeersterrein' AS category, totaal_verkeersterrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'spoorterrein' AS category, spoorterrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'wegverkeersterrein' AS category, wegverkeersterrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'vliegveld' AS category, vliegveld AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'main' AS level, 'totaal_bebouwd_terrein' AS category, totaal_bebouwd_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'woonterrein' AS category, woonterrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'terrein_voor_detailhandel_en_horeca' AS category, terrein_voor_detailhandel_en_horeca AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'terrein_voor_openbare_voorzieningen' AS category, terrein_voor_openbare_voorzieningen AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'terrein_voor_sociaal_culturele_voorz' AS category, terrein_voor_sociaal_culturele_voorz AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'bedrijventerrein' AS category, bedrijventerrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'main' AS level, 'totaal_semi_bebouwd_terrein' AS category, totaal_semi_bebouwd_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'stortplaats' AS category, stortplaats AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'wrakkenopslagplaats' AS category, wrakkenopslagplaats AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'begraafplaats' AS category, begraafplaats AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'delfstofwinplaats' AS category, delfstofwinplaats AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'bouwterrein' AS category, bouwterrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'semi_verhard_overig_terrein' AS category, semi_verhard_overig_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'main' AS level, 'totaal_recreatieterrein' AS category, totaal_recreatieterrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'park_en_plantsoen' AS category, park_en_plantsoen AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'sportterrein' AS category, sportterrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'volkstuin' AS category, volkstuin AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'dagrecreatief_terrein' AS category, dagrecreatief_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'verblijfsrecreatief_terrein' AS category, verblijfsrecreatief_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'main' AS level, 'totaal_agrarisch_terrein' AS category, totaal_agrarisch_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'terrein_voor_glastuinbouw' AS category, terrein_voor_glastuinbouw AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'overig_agrarisch_terrein' AS category, overig_agrarisch_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'main' AS level, 'totaal_bos_en_open_natuurlijk_terrein' AS category, totaal_bos_en_open_natuurlijk_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'bos' AS category, bos AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'open_droog_natuurlijk_terrein' AS category, open_droog_natuurlijk_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'open_nat_natuurlijk_terrein' AS category, open_nat_natuurlijk_terrein AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'main' AS level, 'totaal_binnenwater' AS category, totaal_binnenwater AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'ijsselmeer_markermeer' AS category, ijsselmeer_markermeer AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'afgesloten_zeearm' AS category, afgesloten_zeearm AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'rijn_en_maas' AS category, rijn_en_maas AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'randmeer' AS category, randmeer AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'spaarbekken' AS category, spaarbekken AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'recreatief_binnenwater' AS category, recreatief_binnenwater AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'binnenwater_voor_delfstofwinning' AS category, binnenwater_voor_delfstofwinning AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'vloei_en_of_slibveld' AS category, vloei_en_of_slibveld AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'overig_binnenwater' AS category, overig_binnenwater AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'main' AS level, 'totaal_buitenwater' AS category, totaal_buitenwater AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'waddenzee_eems_dollard' AS category, waddenzee_eems_dollard AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'oosterschelde' AS category, oosterschelde AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'westerschelde' AS category, westerschelde AS area FROM latest
  UNION ALL SELECT regio_key, regio, jaar, 'sub' AS level, 'noordzee' AS category, noordzee AS area FROM latest
), dist AS (
  SELECT regio_key, regio, jaar, level, category || '_relative' AS variable,
    CASE WHEN sum(area) OVER (PARTITION BY regio_key, level) <> 0
         THEN area / CAST(sum(area) OVER (PARTITION BY regio_key, level) AS DOUBLE) END AS share
  FROM long WHERE category IN (SELECT column_name FROM present)
)
SELECT * FROM dist WHERE regio IN (SELECT regio FROM top_titles) AND level = 'main' AND share IS NOT NULL
