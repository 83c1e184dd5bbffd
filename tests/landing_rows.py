"""Small landing CSV files written by the tests.  All names and values are made up."""

from __future__ import annotations

import os

CIRCUITS = """circuitId,circuitRef,name,location,country,lat,lng,alt,url
1,ridge,Ridge Park,Northvale,Alandia,45.5,-3.25,120,http://example.invalid/c/1
2,lago,"Autódromo Lago, Sul",\\N,Belmark,-23.7,-46.7,-5,http://example.invalid/c/2
3,mesa,Mesa Ring,Mesa,Cordania,10.0,20.0,\\N,http://example.invalid/c/3
"""

CONSTRUCTORS = """constructorId,constructorRef,name,nationality,url
10,arrow,Arrow &amp; Co,Alandian,http://example.invalid/t/10
11,bolt,Bolt,\\N,http://example.invalid/t/11
12,bolt_b,Bolt,Belmarkian,http://example.invalid/t/12
"""

DRIVERS = """driverId,driverRef,number,code,forename,surname,dob,nationality,url
100,ana,7,ANA,Ana,Silva,1990-05-01,Alandian,http://example.invalid/d/100
101,ben,\\N,\\N,Ben,,1988-01-02,\\N,http://example.invalid/d/101
102,cy,12,123,Cy,Doe,\\N,Belmarkian,http://example.invalid/d/102
102,cy,12,123,Cy,Doe,\\N,Belmarkian,http://example.invalid/d/102
"""

RACES = """raceId,year,round,circuitId,name,date,time,url,fp1_date,fp1_time,fp2_date,fp2_time,fp3_date,fp3_time,quali_date,quali_time,sprint_date,sprint_time
1000,2020,1,1,Opening GP,2020-03-01,14:00:00,http://example.invalid/r/1000,2020-02-28,10:00:00,2020-02-28,14:00:00,2020-02-29,10:00:00,2020-02-29,14:00:00,\\N,\\N
1001,2020,2,2,Second GP,2020-03-15,\\N,http://example.invalid/r/1001,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N
1002,2021,1,9,Ghost GP,2021-03-01,15:00:00,http://example.invalid/r/1002,2021-02-30,10:00:00,\\N,\\N,\\N,\\N,\\N,\\N,2021-02-28,16:30:00
"""

RESULTS_HEADER = ("resultId,raceId,driverId,constructorId,number,grid,position,positionText,"
                  "positionOrder,points,laps,time,milliseconds,fastestLap,rank,fastestLapTime,"
                  "fastestLapSpeed,statusId\n")
RESULTS = RESULTS_HEADER + """1,1000,100,10,7,1,1,1,1,25,50,1:30:00.000,5400000,40,1,1:20.500,210.250,1
2,1000,101,11,8,2,2,2,2,18,50,+5.250,5405250,38,2,1:20.900,209.100,1
3,1000,102,12,12,3,\\N,R,3,0,20,\\N,\\N,\\N,\\N,\\N,\\N,5
4,1001,100,10,7,2,2,2,2,4.5,40,+1:02.500,\\N,30,1,1:21.000,208.000,1
5,1001,101,11,8,1,1,1,1,10.0,40,1:25:00.000,5100000,31,2,1:21.200,207.500,1
6,1001,102,99,12,0,3,3,3,1,40,+3.000,\\N,10,3,1:22.000,206.000,1
7,1002,100,10,7,1,1,1,1,25,50,1:31:00.000,5460000,22,1,1:19.000,212.000,1
8,1001,100,10,7
9,1002,101,11,8,2,2,2,2,18,50,+2.000,5462000,20,2,1:19.500,211.000,1,extra
"""

PIT_STOPS = """raceId,driverId,stop,lap,time,duration,milliseconds
1000,100,1,20,14:35:00,23.456,23456
1000,101,1,21,14:36:10,1:02.500,62500
"""

LAP_TIMES = """raceId,driverId,lap,position,time,milliseconds
1000,100,1,1,1:30.000,90000
1000,100,2,1,1:29.000,89000
1000,101,1,2,1:31.000,91000
1000,101,1,2,1:31.000,91000
"""

QUALIFYING = """qualifyId,raceId,driverId,constructorId,number,position,q1,q2,q3
1,1000,100,10,7,1,1:20.000,1:19.500,1:19.000
2,1000,101,11,8,2,1:20.500,1:20.000,\\N
"""

SPRINT_RESULTS = """resultId,raceId,driverId,constructorId,number,grid,position,positionText,positionOrder,points,laps,time,milliseconds,fastestLap,fastestLapTime,statusId
1,1002,100,10,7,1,1,1,1,8,20,30:00.000,1800000,10,1:20.000,1
2,1002,101,11,8,2,\\N,R,2,0,5,\\N,\\N,\\N,\\N,3
"""

FILES = {
    "circuits.csv": CIRCUITS, "constructors.csv": CONSTRUCTORS, "drivers.csv": DRIVERS,
    "races.csv": RACES, "results.csv": RESULTS, "pit_stops.csv": PIT_STOPS,
    "lap_times.csv": LAP_TIMES, "qualifying.csv": QUALIFYING, "sprint_results.csv": SPRINT_RESULTS,
}


def write_landing(folder: str, files=None) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in (files or FILES).items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder
